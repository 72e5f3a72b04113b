-- The true values that approx_class_entity_counts estimates.
SELECT scheme, class_id, count(DISTINCT patent_id) AS num_patents, count(DISTINCT inventor_id) AS num_inventors,
    count(DISTINCT assignee_id) AS num_assignees, min(patent_date) AS first_seen_date,
    max(patent_date) AS last_seen_date
FROM patent_classes LEFT JOIN patents USING (patent_id) LEFT JOIN patent_inventors USING (patent_id)
LEFT JOIN patent_assignees USING (patent_id)
WHERE class_id IS NOT NULL GROUP BY ALL
