-- uses: field_contrast_cohort
WITH labelled AS (
    SELECT field_title, unnest(['flag', 'name', 'combined']) AS method, unnest([flag_sex, name_sex, sex]) AS given_sex
    FROM field_contrast_cohort
)
SELECT method, field_title, sex, count(*) FILTER (given_sex = sex) AS n_rows, 100 * n_rows / count(*) AS pct
FROM labelled, (SELECT unnest(['F', 'M', 'U']) AS sex) GROUP BY method, field_title, sex
