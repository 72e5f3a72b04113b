-- uses: distinct_actions
WITH sign_offs AS (
    SELECT action_id, examiner_id, regexp_split_to_array(
        regexp_replace(
            regexp_replace(right(regexp_replace(body, '\s+$', ''), 2001), '\s{10,}', ' ') || 'XXEE',
            '\s+[\w.]+@office\.example|number=''\d+''|[A-Z][a-z]+ \d+, \d{4}', '', 'g'
        ),
        '(?:[^\w\s]\W*|[\d/\t\n-]+)(?:Examiner|Primary\s+Examiner|Petitions\s+Examiner)'
            || '\s?(?:[A-Z]{2}|Art|Unit|[\d\n,]+|XX)'
    ) AS parts
    FROM distinct_actions
)
SELECT action_id, examiner_id, if(len(parts) > 1, nullif(regexp_replace(
    regexp_replace(regexp_extract_all(parts[1], '[^\n/]+')[-1], '\s+', ' ', 'g'), '_x000d_.*|\s+$', ''
), ''), NULL) AS signed_name
FROM sign_offs
