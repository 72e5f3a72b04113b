WITH readable AS (
    SELECT *, json_extract(if(json_valid(file_text), file_text, NULL), '$.patents[*]') AS hits
    FROM landed_files WHERE file_kind = 'search_page'
)
SELECT file_name, hit_no::INTEGER AS hit_no, request_key, hit ->> 'guid' AS guid, hit ->> 'type' AS source_db,
    hit ->> 'inventionTitle' AS invention_title,
    try_cast(left(hit ->> 'datePublished', 10) AS DATE) AS date_published,
    hit ->> 'applicationNumber' AS application_number,
    list_aggregate(hit ->> '$.assigneeName[*]', 'string_agg', '; ') AS assignee_name,
    list_aggregate(hit ->> '$.governmentInterest[*]', 'string_agg', '; ') AS government_interest,
    (hit ->> 'score')::DOUBLE AS score,
    coalesce((hit ->> 'collapsed')::BOOLEAN, true) AS collapsed,
    coalesce((hit ->> 'lastChild')::BOOLEAN, true) AS last_child,
    coalesce((hit ->> 'familyCount')::INTEGER, 1) AS family_count
FROM (SELECT *, generate_subscripts(hits, 1) AS hit_no, unnest(hits) AS hit FROM readable)
