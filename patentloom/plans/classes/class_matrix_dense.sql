-- uses: class_matrix_build
WITH cells AS (SELECT * FROM class_matrix_build WHERE scheme = 'wipo'),
grid AS (SELECT * FROM (SELECT DISTINCT patent_id FROM cells), (SELECT DISTINCT class_id FROM cells))
SELECT patent_id, list(coalesce(cell_value, 0) ORDER BY class_id) AS cell_values
FROM grid LEFT JOIN cells USING (patent_id, class_id) GROUP BY patent_id
