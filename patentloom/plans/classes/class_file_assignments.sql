-- The records of the landed class files that have a patent and a class.
-- uses: delimited_records
WITH records AS (
    SELECT *, CASE left(table_name, 3)
        WHEN 'wip' THEN 'field_id' WHEN 'cpc' THEN 'group_id' WHEN 'ipc' THEN 'section'
        WHEN 'nbe' THEN 'subcategory_id' WHEN 'usp' THEN 'mainclass_id'
        ELSE list_filter(
            ['field_id', 'group_id', 'section', 'subcategory_id', 'mainclass_id'], lambda c: list_contains(names, c)
        )[1]
    END AS class_column
    FROM delimited_records WHERE file_kind = 'class_tsv' AND line_no > 0 AND len(fields) = len(names)
)
SELECT table_name, class_column, fields[list_position(names, 'patent_id')] AS patent_id,
    fields[list_position(names, class_column)] AS class_id,
    try_cast(regexp_extract(fields[list_position(names, 'sequence')], '^[+-]?\d+$') AS BIGINT) AS place
FROM records WHERE patent_id != '' AND class_id != ''
