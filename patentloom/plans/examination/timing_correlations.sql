-- uses: timing_measures
WITH pairs AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b, a.y + 0 * b.y AS x, b.y + 0 * a.y AS y
    FROM timing_measures a JOIN timing_measures b ON a.appl_id IS NOT DISTINCT FROM b.appl_id
)
SELECT measure_a, measure_b, count(x) AS n_pairs,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs GROUP BY measure_a, measure_b
