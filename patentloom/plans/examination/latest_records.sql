-- The newest snapshot of every application.
SELECT * FROM exam_records QUALIFY row_number() OVER (PARTITION BY appl_id ORDER BY fetched_at DESC) = 1
