-- uses: good_bulk_records
WITH counts AS (
    SELECT unnest([1, 2, 3, 4, 5, 6, 7]) AS place,
        unnest(['patent_id', 'patent_type', 'patent_date', 'kind_code', 'num_claims', 'withdrawn', 'patent_title'])
            AS name,
        unnest([
            count(DISTINCT [patent_id]), count(DISTINCT [patent_type]), count(DISTINCT [patent_date]),
            count(DISTINCT [kind_code]), count(DISTINCT [num_claims]), count(DISTINCT [withdrawn]),
            count(DISTINCT [patent_title])
        ]) AS n
    FROM good_bulk_records
)
SELECT patent_id, patent_type, patent_date, kind_code, num_claims, withdrawn, patent_title, file_name,
    (SELECT name FROM counts ORDER BY abs(n - 20), place LIMIT 1) AS partition_column
FROM good_bulk_records
