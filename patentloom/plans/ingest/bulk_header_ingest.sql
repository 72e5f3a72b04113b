-- uses: delimited_records
WITH accepted AS (
    SELECT * FROM delimited_records WHERE NOT list_contains(names, '') AND list_unique(names) = len(names)
), good AS (
    SELECT *, (row_number() OVER (PARTITION BY file_name ORDER BY line_no))::INTEGER AS record_no
    FROM accepted WHERE line_no > 0 AND len(fields) = len(names)
), cells AS (
    SELECT table_name, file_name, record_no, column_name,
        nullif(fields[list_position(names, column_name)], '') AS cell_value
    FROM good JOIN (SELECT DISTINCT table_name, unnest(names) AS column_name FROM accepted) USING (table_name)
), types AS (
    SELECT table_name, column_name, CASE
        WHEN bool_and(regexp_full_match(cell_value, '0|-?[1-9][0-9]{0,17}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell_value, '\d{4}-\d\d-\d\d') AND cell_value >= '0001'
            AND try_cast(cell_value AS DATE) IS NOT NULL) FILTER (cell_value IS NOT NULL) THEN 'date'
        ELSE 'string'
    END AS column_type
    FROM cells GROUP BY table_name, column_name
)
SELECT table_name, file_name, record_no, column_name, column_type, cell_value
FROM cells JOIN types USING (table_name, column_name)
