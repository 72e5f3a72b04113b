WITH usual_names AS (
    SELECT assignee_id, organization FROM patent_assignees WHERE organization IS NOT NULL
    GROUP BY assignee_id, organization
    QUALIFY row_number() OVER (PARTITION BY assignee_id ORDER BY count(DISTINCT patent_id) DESC, organization) = 1
)
SELECT assignee_id, usual_names.organization, count(DISTINCT patent_id) AS num_patents,
    count(DISTINCT inventor_id) AS num_inventors, min(patent_date) AS first_seen_date,
    max(patent_date) AS last_seen_date,
    count(DISTINCT year(patent_date))::INTEGER AS years_active
FROM patent_assignees LEFT JOIN usual_names USING (assignee_id) LEFT JOIN patents USING (patent_id)
LEFT JOIN patent_inventors USING (patent_id)
WHERE assignee_id IS NOT NULL GROUP BY ALL
