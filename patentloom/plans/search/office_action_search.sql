SELECT action_id, row_number() OVER (ORDER BY action_id) AS result_no, count(*) OVER () AS num_found, submitted_at,
    sections.document_code AS document_code, application_numbers[1] AS application_number
FROM (SELECT DISTINCT * FROM office_actions) WHERE sections.document_code IN ('CTNF', 'CTFR')
QUALIFY result_no BETWEEN 11 AND 2010
