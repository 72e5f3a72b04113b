WITH members AS (
    SELECT 'cpc_subsection' AS entity, left(class_id, 3) AS entity_id, * FROM patent_classes WHERE scheme = 'cpc'
    UNION ALL SELECT 'cpc_group', class_id, * FROM patent_classes WHERE scheme = 'cpc'
    UNION ALL SELECT 'cpc_subgroup', subclass_id, * FROM patent_classes WHERE scheme = 'cpc'
    UNION ALL SELECT 'uspc_mainclass', class_id, * FROM patent_classes WHERE scheme = 'uspc'
    UNION ALL SELECT 'uspc_subclass', subclass_id, * FROM patent_classes WHERE scheme = 'uspc'
), entities AS (
    SELECT entity, entity_id, scheme, count(DISTINCT patent_id) AS num_patents,
        count(DISTINCT inventor_id) AS num_inventors, count(DISTINCT assignee_id) AS num_assignees,
        min(patent_date) AS first_seen_date, max(patent_date) AS last_seen_date,
        count(DISTINCT year(patent_date))::INTEGER AS years_active
    FROM (SELECT DISTINCT entity, entity_id, scheme, patent_id FROM members WHERE entity_id IS NOT NULL)
    LEFT JOIN patents USING (patent_id)
    LEFT JOIN (FROM patent_inventors UNION ALL BY NAME FROM patent_assignees) USING (patent_id)
    GROUP BY ALL
)
SELECT entity, entity_id, row_number() OVER (PARTITION BY entity ORDER BY num_patents DESC, entity_id) AS result_no,
    title, num_patents, num_inventors, num_assignees, first_seen_date, last_seen_date, years_active
FROM entities LEFT JOIN class_catalog
    ON class_catalog.scheme = entities.scheme AND class_id = entity_id AND entity IN ('cpc_group', 'uspc_mainclass')
WHERE last_seen_date > DATE '2020-12-31'
