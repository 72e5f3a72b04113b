SELECT scheme, patent_id, class_id, sum(coalesce(sequence_no, 0)::BIGINT + 1)::BIGINT AS cell_value
FROM patent_classes WHERE class_id IS NOT NULL GROUP BY ALL
