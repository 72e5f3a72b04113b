-- The records of all landed tab-separated files, each with the names in its file's header, which is line 0.
WITH files AS (
    SELECT file_kind, request_key, file_name, if(
        file_kind = 'class_tsv',
        list_transform(
            regexp_extract_all(file_text, '(?s)(?:\\.|[^\\\n])*\n|(?:\\.?|[^\\\n])+$'),
            lambda line: list_transform(
                regexp_extract_all(regexp_replace(line, '\r?\n$', '') || chr(9), '(?s)((?:\\.|[^\\\t])*)\t', 1),
                lambda field: regexp_replace(field, '(?s)\\(.)', '\1', 'g')
            )
        ),
        list_transform(
            list_filter(
                regexp_extract_all(file_text,
                    '(?:"(?:[^"]|"")*"|[^\t\n]*)(?:\t(?:"(?:[^"]|"")*"|[^\t\n]*))*\r?(?:\n|$)'),
                lambda line: line != ''
            ),
            lambda line: list_transform(
                regexp_extract_all(regexp_replace(line, '\r?\n$', '') || chr(9), '("(?:[^"]|"")*"|[^\t]*)\t', 1),
                lambda field: if(regexp_full_match(field, '"(?:[^"]|"")*"'), replace(field[2:-2], '""', '"'), field)
            )
        )
    ) AS records
    FROM landed_files WHERE file_kind IN ('bulk_tsv', 'class_tsv')
)
SELECT file_kind, request_key AS table_name, file_name, records[1] AS names,
    generate_subscripts(records, 1) - 1 AS line_no, unnest(records) AS fields
FROM files
