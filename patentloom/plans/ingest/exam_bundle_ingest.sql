WITH bundles AS (
    SELECT file_name, request_key, NOT json_valid(file_text) AS repaired,
        json_extract(CASE
            WHEN json_valid(file_text) THEN file_text
            WHEN json_valid(file_text || ']}') AND NOT regexp_matches(file_text, ',\s*$') THEN file_text || ']}'
        END, '$.PatentData[*]') AS records
    FROM landed_files WHERE file_kind = 'exam_bundle'
)
SELECT file_name, record_no::INTEGER AS record_no, request_key, repaired,
    record ->> '$.patentCaseMetadata.applicationNumberText.value' AS application_number,
    record ->> '$.patentCaseMetadata.patentPublicationIdentification.publicationNumber' AS publication_number,
    record ->> '$.patentCaseMetadata.groupArtUnitNumber.value' AS art_unit,
    record ->> '$.patentCaseMetadata.applicationStatusCategory' AS status,
    coalesce(json_array_length(record, '$.prosecutionHistoryDataBag.prosecutionHistoryData'), 0)::INTEGER AS n_events
FROM (SELECT *, generate_subscripts(records, 1) AS record_no, unnest(records) AS record FROM bundles)
