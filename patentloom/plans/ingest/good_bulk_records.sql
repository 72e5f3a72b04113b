-- The well-formed records of the landed bulk files, with their place of origin.
WITH records AS (
    SELECT file_name, landed_at, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (
        SELECT *, regexp_extract_all(file_text,
            '(?:"(?:[^"]|"")*"|[^\t\n]*)(?:\t(?:"(?:[^"]|"")*"|[^\t\n]*))*\r?(?:\n|$)') AS lines
        FROM landed_files WHERE file_kind = 'bulk_tsv'
    )
), split AS (
    SELECT *, list_transform(
        regexp_extract_all(regexp_replace(line, '\r?\n$', '') || chr(9), '("(?:[^"]|"")*"|[^\t]*)\t', 1),
        lambda field: nullif(if(regexp_full_match(field, '"(?:[^"]|"")*"'), replace(field[2:-2], '""', '"'), field), '')
    ) AS f
    FROM records WHERE line_no > 1
), typed AS (
    SELECT f, file_name, landed_at, line_no, f[1] AS patent_id, f[2] AS patent_type,
        if(regexp_full_match(f[3], '\d{4}-\d\d-\d\d') AND f[3] >= '0001', try_cast(f[3] AS DATE), NULL) AS patent_date,
        f[4] AS kind_code,
        if(regexp_full_match(f[5], '[+-]?\d+'), try_cast(f[5] AS INTEGER), NULL) AS num_claims,
        if(regexp_full_match(f[6], '[+-]?\d+'), try_cast(f[6] AS INTEGER), NULL) AS withdrawn,
        f[7] AS patent_title
    FROM split WHERE len(f) = 7
)
SELECT * EXCLUDE (f) FROM typed
WHERE patent_id IS NOT NULL
    AND (f[3] IS NULL) = (patent_date IS NULL)
    AND (f[5] IS NULL) = (num_claims IS NULL)
    AND (f[6] IS NULL) = (withdrawn IS NULL)
