WITH readable AS (
    SELECT *, json_extract(page, '$.response.docs[*]') AS docs
    FROM (SELECT *, if(json_valid(file_text), file_text, NULL) AS page FROM landed_files
        WHERE file_kind = 'action_page')
    WHERE json_type(page, '$.response.docs') = 'ARRAY'
), actions AS (
    SELECT request_key, try_cast(doc ->> 'id' AS BIGINT) AS action_id, doc
    FROM (SELECT *, generate_subscripts(docs, 1) AS place, unnest(docs) AS doc FROM readable)
    WHERE action_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_key, action_id ORDER BY page_no, file_name, place) = 1
), claims AS (
    SELECT request_key, max(try_cast(page ->> '$.response.numFound' AS BIGINT)) AS claimed FROM readable GROUP BY ALL
)
SELECT request_key, action_id, try_cast(doc ->> 'submissionDate' AS TIMESTAMP) AS submitted_at,
    doc ->> '$.patentApplicationNumber[0]' AS application_number,
    doc ->> '$.examinerEmployeeNumber[0]' AS examiner_number,
    doc ->> '$.bodyText[0]' AS body_text,
    coalesce(count(*) OVER (PARTITION BY request_key) >= claimed, false) AS request_complete
FROM actions JOIN claims USING (request_key)
