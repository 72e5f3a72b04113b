-- uses: active_inventor_cohort
SELECT country, count(*) FILTER (name_sex = 'F') AS female, count(*) FILTER (name_sex = 'M') AS male,
    count(*) AS n_rows,
    female / (female + male) AS proportion_female, n_rows > 100000 AS is_large
FROM active_inventor_cohort GROUP BY country HAVING female + male > 0
