-- Per inventor row, the values that the profiles average.
-- uses: search_set_inventor_table
SELECT appl_id, inventor_no, search_set, first_name, last_name, country,
    (country = 'US')::INTEGER AS share_us, if(country = 'US', state_code = 'CA', NULL)::INTEGER AS share_california,
    year(publication_date) AS mean_year, (category = 'Utility')::INTEGER AS share_utility,
    (business != 'UNDISCOUNTED')::INTEGER AS share_small_business,
    (first_inventor = 'true')::INTEGER AS share_inventor_first,
    count(*) OVER (PARTITION BY appl_id) AS mean_team_size, classification_days AS mean_classification_days,
    first_action_days AS mean_first_action_days, nullif(n_actions, 0) AS mean_rounds,
    any_accept::INTEGER AS share_accepted, (status = 'Patented Case')::INTEGER AS share_patented
FROM search_set_inventor_table
