SELECT guid, family_id, source_db, language_code, date_published,
    count(*) OVER (PARTITION BY family_key) AS family_count
FROM (SELECT DISTINCT *, coalesce('family ' || family_id, guid) AS family_key FROM publications)
QUALIFY row_number() OVER (
    PARTITION BY family_key
    ORDER BY language_code IS DISTINCT FROM 'EN', list_position(['USPAT', 'US-PGPUB', 'FPRS'], source_db) NULLS LAST,
        date_published DESC NULLS LAST, guid
) = 1
