WITH ids AS (
    SELECT 'application' AS id_kind, replace(application_number, '/', '') AS request_id FROM publications
    UNION SELECT 'patent', patent_id FROM patents
), counted AS (
    SELECT *, (count(*) OVER (PARTITION BY id_kind) + 749) // 750 AS n_batches FROM ids WHERE request_id != ''
)
SELECT id_kind, request_id, row_number() OVER sorted AS id_no,
    ((row_number() OVER sorted + 749) // 750)::INTEGER AS fixed_batch,
    (ntile(n_batches) OVER sorted)::INTEGER AS balanced_batch
FROM counted
WINDOW sorted AS (PARTITION BY id_kind ORDER BY request_id)
