SELECT action_id, place::INTEGER AS rejection_no, application_numbers[1] AS application_number,
    sections.art_unit AS art_unit, sections.document_code AS document_code, entry.ground AS ground,
    entry.claim_numbers AS claim_numbers, entry.cited.guid AS cited_guid, entry.cited.paragraph AS cited_paragraph
FROM (
    SELECT *, generate_subscripts(rejections, 1) AS place, unnest(rejections) AS entry
    FROM (SELECT DISTINCT * FROM office_actions)
)
