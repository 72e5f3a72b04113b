-- uses: class_file_assignments
SELECT table_name, patent_id, class_id, sum(coalesce(place, 0) + 1)::BIGINT AS cell_value
FROM class_file_assignments GROUP BY ALL
