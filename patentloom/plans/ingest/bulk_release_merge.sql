-- uses: good_bulk_records
WITH winners AS (
    SELECT * FROM good_bulk_records
    QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1
)
SELECT w.patent_id, w.patent_type, w.patent_date, w.kind_code, w.num_claims, w.withdrawn, w.patent_title,
    p.patent_abstract,
    CASE
        WHEN p.patent_id IS NULL THEN 'inserted'
        WHEN (w.patent_type, w.patent_date, w.kind_code, w.num_claims, w.withdrawn, w.patent_title) IS DISTINCT FROM
            (p.patent_type, p.patent_date, p.kind_code, p.num_claims, p.withdrawn, p.patent_title) THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM winners w LEFT JOIN patents p ON p.patent_id = w.patent_id
UNION ALL
SELECT *, 'unchanged' FROM patents WHERE patent_id NOT IN (SELECT patent_id FROM winners)
