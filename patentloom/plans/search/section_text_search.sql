-- uses: document_words
WITH found AS (
    SELECT 'publication' AS search_name, * FROM document_words
    WHERE source_db = 'US-PGPUB' AND category = 'UTILITY' AND filing_date <= DATE '2019-01-20'
        AND contains(' ' || array_to_string(abstract_words, ' ') || ' ', ' turbine vane ')
    UNION ALL
    SELECT 'grant', * FROM document_words
    WHERE source_db = 'USPAT' AND date_published >= DATE '2005-01-01'
        AND list_contains(claims_words, 'silicon') AND list_contains(title_words, 'wet')
)
SELECT search_name, guid,
    row_number() OVER (PARTITION BY search_name ORDER BY date_published DESC NULLS LAST, guid) AS result_no,
    date_published, filing_date, invention_title
FROM found
