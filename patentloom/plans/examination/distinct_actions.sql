-- Distinct office actions with their examiner and application.
SELECT DISTINCT action_id, submitted_at, body_text[1] AS body,
    nullif(regexp_replace(examiner_numbers[1], '^\s+|\s+$', '', 'g'), '') AS examiner_id,
    nullif(replace(application_numbers[1], '/', ''), '') AS appl_id
FROM office_actions
