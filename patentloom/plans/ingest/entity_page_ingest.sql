WITH readable AS (
    SELECT *, list_filter(json_keys(page), lambda k: k NOT IN ('error', 'count') AND NOT contains(k, 'total_')) AS names
    FROM (SELECT *, if(json_valid(file_text), file_text, NULL) AS page FROM landed_files
        WHERE file_kind = 'entity_page')
), entries AS (
    SELECT request_key, names[1] AS entity, unnest(json_extract(json_extract(page, names[1]), '$[*]')) AS entry
    FROM readable
    WHERE names IN (['patent_citations'], ['application_citations']) AND (page ->> 'error') IS DISTINCT FROM 'true'
)
SELECT DISTINCT request_key, entity, entry ->> 'patent_number' AS patent_number,
    try_cast(entry ->> 'citation_sequence' AS INTEGER) AS citation_sequence,
    entry ->> 'cited_patent_number' AS cited_patent_number,
    entry ->> 'cited_application_number' AS cited_application_number,
    entry ->> 'citation_kind' AS citation_kind,
    entry ->> 'citation_category' AS citation_category,
    try_cast(regexp_extract(entry ->> 'citation_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS citation_date
FROM entries
