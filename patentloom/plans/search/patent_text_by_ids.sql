WITH applications AS (
    SELECT if(regexp_matches(bare, '^[A-Z]{2}'), bare, 'US' || bare) AS id
    FROM (SELECT regexp_replace(unnest(application_numbers), '[/,]', '', 'g') AS bare FROM office_actions)
), found AS (
    SELECT 'application' AS id_kind, if(regexp_matches(bare, '^[A-Z]{2}'), bare, 'US' || bare) AS request_id,
        * EXCLUDE (bare)
    FROM (SELECT *, regexp_replace(application_number, '[/,]', '', 'g') AS bare FROM publications)
    WHERE source_db = 'US-PGPUB' AND request_id IN (SELECT id FROM applications)
    UNION ALL
    SELECT 'grant', guid, * FROM publications
    WHERE source_db = 'USPAT'
        AND guid IN (SELECT r.cited.guid FROM (SELECT unnest(rejections) AS r FROM office_actions))
)
SELECT DISTINCT id_kind, request_id, guid, date_published, invention_title,
    if(assignee_names IS NULL, NULL, coalesce(list_aggregate(assignee_names, 'string_agg', ' '), '')) AS assignees,
    claims_html
FROM found
