-- uses: profile_inputs, search_set_inventor_sexing
WITH persons AS (
    SELECT (search_set = 'pharmaceutical')::INTEGER AS share_pharmaceutical, * FROM profile_inputs
    QUALIFY row_number() OVER (PARTITION BY first_name, last_name, country ORDER BY appl_id, inventor_no) = 1
), means AS (
    SELECT sex_in_country AS group_name, avg(COLUMNS('^(share|mean)_'))
    FROM persons JOIN search_set_inventor_sexing USING (appl_id, inventor_no) GROUP BY sex_in_country
)
SELECT * FROM means
UNION ALL
SELECT 'difference', max(COLUMNS('^(share|mean)_')) FILTER (group_name = 'F')
    - max(COLUMNS('^(share|mean)_')) FILTER (group_name = 'M')
FROM means
