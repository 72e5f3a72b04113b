WITH last_places AS (
    SELECT inventor_id, city, country
    FROM patent_inventors JOIN patents USING (patent_id) JOIN locations USING (location_id)
    WHERE patent_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY inventor_id ORDER BY patent_date DESC, patent_id DESC, location_id) = 1
)
SELECT inventor_id, count(DISTINCT patent_id) AS num_patents, count(DISTINCT assignee_id) AS num_assignees,
    min(patent_date) AS first_seen_date, max(patent_date) AS last_seen_date,
    count(DISTINCT year(patent_date))::INTEGER AS years_active, city AS last_city, country AS last_country
FROM inventors LEFT JOIN patent_inventors USING (inventor_id) LEFT JOIN patents USING (patent_id)
LEFT JOIN patent_assignees USING (patent_id) LEFT JOIN last_places USING (inventor_id)
GROUP BY ALL
