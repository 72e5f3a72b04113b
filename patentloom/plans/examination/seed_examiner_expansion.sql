-- uses: examiner_links, latest_records, seed_set_search
WITH seeds AS (
    SELECT replace(application_number, '/', '') AS appl_id FROM seed_set_search WHERE application_number IS NOT NULL
), expanded AS (
    SELECT appl_id, count(DISTINCT examiner_id) AS n_examiners, count(DISTINCT action_id) AS n_actions
    FROM examiner_links WHERE examiner_id IN (SELECT examiner_id FROM examiner_links JOIN seeds USING (appl_id))
    GROUP BY appl_id
), records AS (
    SELECT appl_id, fetched_at,
        regexp_replace(case_metadata.patentPublicationIdentification.publicationNumber, '-?(\d+)-?', '-\1-') AS guid
    FROM latest_records
)
SELECT DISTINCT appl_id, appl_id IN (SELECT appl_id FROM seeds) AS is_seed, n_examiners, n_actions,
    fetched_at IS NOT NULL AS has_record, guid, invention_title
FROM expanded LEFT JOIN records USING (appl_id) LEFT JOIN publications USING (guid)
