-- uses: entity_page_ingest
WITH citations AS (
    SELECT DISTINCT * EXCLUDE (request_key),
        if(entity = 'patent_citations', cited_patent_number, cited_application_number) AS cited_number
    FROM entity_page_ingest
), focal AS (
    SELECT patent_id FROM patent_classes WHERE scheme = 'cpc' AND class_id = 'G06F'
), found AS (
    SELECT if(entity = 'patent_citations', 'patents_cited', 'applications_cited') AS query_name, *
    FROM citations WHERE patent_number IN (FROM focal)
    UNION ALL
    SELECT 'cited_by', * FROM citations WHERE entity = 'patent_citations' AND cited_patent_number IN (FROM focal)
)
SELECT query_name, row_number() OVER (PARTITION BY query_name
        ORDER BY patent_number, citation_sequence, cited_number, citation_kind, citation_category, citation_date
    ) AS result_no,
    patent_number, citation_sequence, cited_number, citation_kind, citation_category, citation_date
FROM found
