-- uses: assignee_entity_table
WITH found AS (
    SELECT 'universities' AS query_name, assignee_id, num_patents AS matched_patents FROM assignee_entity_table
    WHERE num_patents >= 2 AND list_contains(regexp_extract_all(lower(organization), '[\p{L}\p{N}]+'), 'university')
    UNION ALL
    SELECT 'meteorology', assignee_id, count(DISTINCT patent_id)
    FROM patent_assignees JOIN patents USING (patent_id) JOIN patent_classes USING (patent_id)
    WHERE patent_date >= DATE '2002-01-08' AND scheme = 'cpc' AND class_id = 'G01W' GROUP BY assignee_id
)
SELECT query_name, assignee_id,
    row_number() OVER (PARTITION BY query_name ORDER BY num_patents DESC, assignee_id) AS result_no,
    organization, matched_patents, num_patents, num_inventors, first_seen_date, last_seen_date, years_active
FROM found JOIN assignee_entity_table USING (assignee_id)
