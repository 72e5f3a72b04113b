WITH lines AS (
    SELECT class_id, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line
    FROM (SELECT class_id, string_split(schedule_html, chr(10)) AS parts FROM class_catalog WHERE scheme = 'uspc')
), starts AS (
    SELECT class_id, min(line_no) AS first_no,
        regexp_extract_all(arg_min(line, line_no), '>([^<]+)</', 1)[2] AS class_title
    FROM lines WHERE contains(line, '<table summary') GROUP BY class_id
), bounds AS (
    SELECT class_id, class_title, first_no, min(line_no) AS last_no
    FROM starts JOIN lines USING (class_id)
    WHERE class_title IS NOT NULL AND line_no > first_no AND contains(line, 'Start global footer') GROUP BY ALL
), table_rows AS (
    SELECT class_id, class_title, line_no, string_split(line, '</td>') AS cells
    FROM bounds JOIN lines USING (class_id)
    WHERE line_no BETWEEN first_no AND last_no AND contains(line, '<tr')
    QUALIFY row_number() OVER (PARTITION BY class_id ORDER BY line_no) > 2
)
SELECT class_id, (row_number() OVER (PARTITION BY class_id ORDER BY line_no))::INTEGER AS row_no, class_title,
    try_cast(regexp_extract(cells[2], ''', ''([0-9.]+)''', 1) AS DOUBLE) AS subclass,
    rtrim(regexp_extract(cells[5], '> *([A-Za-z][^>]+)<', 1), ' ') AS description
FROM table_rows
WHERE len(cells) > 5 AND regexp_matches(cells[2], ''', ''([0-9.]+)''')
    AND regexp_matches(cells[5], '> *([A-Za-z][^>]+)<')
