-- uses: inventor_sex_table
WITH methods AS (SELECT unnest(['world', 'births', 'census', 'social', 'aggregate']) AS method,
    unnest(range(1, 6)) AS place),
predictions AS (
    SELECT method, inventor_id, flag_sex,
        round([prob_world, prob_births, prob_census, prob_social, prob_fem][place], 9) AS p
    FROM methods LEFT JOIN inventor_sex_table ON true
)
SELECT method, count(inventor_id) AS n_inventors, avg((p != 0.5)::INTEGER) AS share_sexed,
    avg(((p > 0.5 AND flag_sex = 'F') OR (p < 0.5 AND flag_sex = 'M'))::INTEGER) AS share_agreeing
FROM predictions GROUP BY method
