-- uses: distinct_actions
SELECT action_id, examiner_id, nullif(regexp_replace(
    regexp_extract(
        body,
        'directed to (?:primary )?(?:examiner )?([A-Z][^/\n\t]+?) who(?: may be reached|se (?:telephone )?number)', 1
    ),
    '(?:Primary\s|Petitions\s)?Examiner\s|,$', '', 'g'
), '') AS intext
FROM distinct_actions
