-- uses: name_source_probabilities
WITH said AS (SELECT *, CASE WHEN p > 0.5 THEN 'F' WHEN p < 0.5 THEN 'M' ELSE 'U' END AS sex
    FROM name_source_probabilities)
SELECT name_source, avg((sex = sex_in_country)::INTEGER) AS accuracy,
    avg((sex != 'U')::INTEGER) FILTER (row_key IS NOT NULL) AS share_determinate
FROM said GROUP BY name_source
