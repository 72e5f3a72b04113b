-- The events of the newest snapshots, in list order.
-- uses: latest_records
SELECT appl_id, listed, entry.eventCode AS code,
    if(regexp_full_match(entry.eventDate, '\d{4}-\d\d-\d\d') AND entry.eventDate >= '0001',
        try_cast(entry.eventDate AS DATE), NULL) AS event_date
FROM (
    SELECT appl_id, generate_subscripts(history_bag.prosecutionHistoryData, 1) AS listed,
        unnest(history_bag.prosecutionHistoryData) AS entry
    FROM latest_records
)
