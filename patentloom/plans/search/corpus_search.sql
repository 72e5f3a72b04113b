-- uses: corpus_matches
WITH best AS (
    SELECT *, count(*) OVER (PARTITION BY family_key) AS family_count, count(*) OVER () AS total_matches
    FROM corpus_matches
    QUALIFY row_number() OVER (
        PARTITION BY family_key
        ORDER BY list_position(['USPAT', 'US-PGPUB', 'USOCR'], source_db), date_published DESC NULLS LAST, guid
    ) = 1
)
SELECT guid, row_number() OVER (ORDER BY date_published DESC NULLS LAST, guid) AS result_no, source_db, date_published,
    invention_title, family_count, total_matches
FROM best
