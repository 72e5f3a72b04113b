WITH teams AS (
    SELECT patent_id, list_sort(list(DISTINCT inventor_id)) AS inventor_ids,
        list_sort(list(DISTINCT inventor_id) FILTER (country = 'US')) AS matched_inventor_ids
    FROM patent_inventors LEFT JOIN locations USING (location_id) GROUP BY patent_id HAVING bool_or(country = 'US')
), candidates AS (
    SELECT *, regexp_extract_all(lower(regexp_replace(patent_abstract, '<[^>]*>', ' ', 'g')), '[\p{L}\p{N}]+') AS words
    FROM patents JOIN teams USING (patent_id) WHERE patent_date >= DATE '2002-01-08'
), found AS (
    SELECT 'any' AS query_name, * FROM candidates WHERE list_has_any(words, ['motorcycle', 'scooter'])
    UNION ALL SELECT 'all', * FROM candidates WHERE list_has_all(words, ['photographic', 'noodle'])
)
SELECT query_name, patent_id, row_number() OVER (PARTITION BY query_name ORDER BY patent_date, patent_id) AS result_no,
    patent_date, patent_title, inventor_ids, matched_inventor_ids
FROM found
