-- The dictionaries' probabilities as rows. A row of nulls keeps every dictionary present.
-- uses: search_set_inventor_sexing
SELECT appl_id || '#' || inventor_no AS row_key, sex_in_country,
    unnest(['world', 'births', 'census', 'social', 'in_country']) AS name_source,
    unnest([prob_world, prob_births, prob_census, prob_social, prob_in_country]) AS p
FROM (SELECT * FROM search_set_inventor_sexing UNION ALL BY NAME SELECT NULL AS appl_id)
