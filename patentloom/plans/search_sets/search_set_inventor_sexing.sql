-- uses: search_set_inventor_table
SELECT appl_id, inventor_no, search_set,
    coalesce(max(prob_fem) FILTER (n.country = 'ALL' AND name_source = 'world'), 0.5) AS prob_world,
    coalesce(max(prob_fem) FILTER (n.country = 'ALL' AND name_source = 'births'), 0.5) AS prob_births,
    coalesce(max(prob_fem) FILTER (n.country = 'ALL' AND name_source = 'census'), 0.5) AS prob_census,
    coalesce(max(prob_fem) FILTER (n.country = 'ALL' AND name_source = 'social'), 0.5) AS prob_social,
    max(prob_fem) FILTER (n.country = i.country AND name_source = 'world') AS prob_in_country,
    CASE WHEN prob_in_country > 0.5 THEN 'F' WHEN prob_in_country < 0.5 THEN 'M' ELSE 'U' END AS sex_in_country
FROM search_set_inventor_table i LEFT JOIN given_names n ON given_name = lower(first_name)
GROUP BY appl_id, inventor_no, search_set
