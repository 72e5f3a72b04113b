WITH counts AS (
    SELECT 'patents' AS table_name, * FROM (UNPIVOT (SELECT count(DISTINCT [COLUMNS(*)]) FROM patents) ON COLUMNS(*))
    UNION ALL SELECT 'inventors', * FROM (UNPIVOT (SELECT count(DISTINCT [COLUMNS(*)]) FROM inventors) ON COLUMNS(*))
    UNION ALL SELECT 'patent_inventors', *
    FROM (UNPIVOT (SELECT count(DISTINCT [COLUMNS(*)]) FROM patent_inventors) ON COLUMNS(*))
    UNION ALL SELECT 'patent_assignees', *
    FROM (UNPIVOT (SELECT count(DISTINCT [COLUMNS(*)]) FROM patent_assignees) ON COLUMNS(*))
    UNION ALL SELECT 'patent_classes', *
    FROM (UNPIVOT (SELECT count(DISTINCT [COLUMNS(*)]) FROM patent_classes) ON COLUMNS(*))
    UNION ALL SELECT 'locations', * FROM (UNPIVOT (SELECT count(DISTINCT [COLUMNS(*)]) FROM locations) ON COLUMNS(*))
)
SELECT n.table_name, n.name AS column_name, n.value AS distinct_values,
    row_number() OVER (PARTITION BY n.table_name ORDER BY abs(n.value - 20), c.ordinal_position) = 1 AS chosen
FROM counts n JOIN information_schema.columns c ON c.table_name = n.table_name AND c.column_name = n.name
