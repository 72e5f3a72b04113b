-- uses: entity_page_ingest
WITH citing AS (
    SELECT patent_number AS patent_id, count(DISTINCT cited_patent_number) AS n_patents,
        count(DISTINCT cited_application_number) AS n_applications
    FROM entity_page_ingest GROUP BY ALL
), cited AS (
    SELECT cited_patent_number AS patent_id, count(DISTINCT patent_number) AS n_citing FROM entity_page_ingest
    GROUP BY ALL
)
SELECT patent_id, coalesce(n_patents, 0) AS num_patents_cited, coalesce(n_applications, 0) AS num_applications_cited,
    num_patents_cited + num_applications_cited AS num_documents_cited, coalesce(n_citing, 0) AS num_times_cited
FROM citing FULL JOIN cited USING (patent_id)
WHERE patent_id IS NOT NULL AND num_documents_cited + num_times_cited > 0
