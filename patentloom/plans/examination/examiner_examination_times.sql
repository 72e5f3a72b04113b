-- uses: examiner_links, listed_events
WITH firsts AS (
    SELECT appl_id, first(event_date ORDER BY listed) FILTER (code = 'FWDX') AS forwarded_date,
        first(event_date ORDER BY listed) FILTER (left(code, 4) IN ('CTNF', 'CTFR', 'EX.R', 'N/=.')) AS action_date
    FROM listed_events GROUP BY appl_id
)
SELECT DISTINCT examiner_id, appl_id, forwarded_date, action_date, (action_date - forwarded_date)::INTEGER AS days
FROM examiner_links JOIN firsts USING (appl_id) WHERE forwarded_date IS NOT NULL AND action_date IS NOT NULL
