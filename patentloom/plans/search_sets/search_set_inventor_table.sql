-- uses: application_features, inventors_from_records, search_set_documents
SELECT appl_id, inventor_no, 'i' || row_number() OVER (ORDER BY appl_id, inventor_no) AS row_id, guid,
    if(guid IN (SELECT guid FROM search_set_documents WHERE in_pharmaceutical), 'pharmaceutical', 'mechanical')
        AS search_set,
    first_name, last_name,
    regexp_replace(concat_ws(' ', first_name, middle_name, last_name), '\s+', ' ', 'g') AS full_name,
    if((country IS NULL OR country = '') AND state_code != '', 'US', country) AS country, state_code,
    publication_date, status, category, business, first_inventor, classification, classification_days,
    first_action_days, n_actions, any_accept
FROM inventors_from_records JOIN application_features USING (appl_id)
WHERE appl_id IN (SELECT appl_id FROM search_set_documents) AND guid != '' AND first_name != ''
    AND last_name IS NOT NULL
