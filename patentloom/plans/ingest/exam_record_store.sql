SELECT regexp_replace(case_metadata.patentPublicationIdentification.publicationNumber, '-?(\d+)-?', '-\1-') AS guid,
    appl_id, regexp_replace(case_metadata.applicationNumberText.value, '^(\d{2})/?', '\1/') AS application_number,
    fetched_at, case_metadata.applicationStatusCategory AS status,
    coalesce(len(history_bag.prosecutionHistoryData), 0)::INTEGER AS n_events
FROM exam_records
WHERE guid != ''
QUALIFY row_number() OVER (PARTITION BY guid ORDER BY fetched_at, appl_id) = 1
