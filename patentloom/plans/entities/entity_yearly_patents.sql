WITH links AS (
    SELECT 'inventor' AS entity, inventor_id AS entity_id, patent_id FROM patent_inventors
    UNION SELECT 'assignee', assignee_id, patent_id FROM patent_assignees WHERE assignee_id IS NOT NULL
)
SELECT entity, entity_id, year(patent_date)::INTEGER AS grant_year, count(*) AS num_patents
FROM links JOIN patents USING (patent_id) WHERE patent_date IS NOT NULL GROUP BY ALL
