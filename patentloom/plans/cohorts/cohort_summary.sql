-- uses: active_inventor_cohort
WITH measured AS (
    SELECT unnest(['n_countries', 'n_inventors', 'first_date', 'last_date']) AS measure,
        unnest([n_countries, n_inventors, first_date - DATE '1970-01-01', last_date - DATE '1970-01-01'])::DOUBLE AS x
    FROM active_inventor_cohort
    UNION ALL SELECT 'n_patents', any_value(n_patents) FROM active_inventor_cohort GROUP BY inventor_id
    UNION ALL SELECT unnest(['n_countries', 'n_inventors', 'first_date', 'last_date', 'n_patents']), NULL
)
SELECT measure, count(x) AS n_values, min(x) AS minimum, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
    avg(x) AS mean, quantile_cont(x, 0.75) AS q3, max(x) AS maximum
FROM measured GROUP BY measure
