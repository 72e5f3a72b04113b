-- uses: profile_inputs
WITH means AS (
    SELECT search_set AS group_name, avg(COLUMNS('^(share|mean)_'))
    FROM (SELECT * FROM profile_inputs QUALIFY inventor_no = min(inventor_no) OVER (PARTITION BY appl_id))
    GROUP BY search_set
)
SELECT * FROM means
UNION ALL
SELECT 'difference', max(COLUMNS('^(share|mean)_')) FILTER (group_name = 'mechanical')
    - max(COLUMNS('^(share|mean)_')) FILTER (group_name = 'pharmaceutical')
FROM means
