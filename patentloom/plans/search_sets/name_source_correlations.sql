-- uses: name_source_probabilities
WITH pairs AS (
    SELECT a.name_source AS source_a, b.name_source AS source_b, a.p + 0 * b.p AS x, b.p + 0 * a.p AS y
    FROM name_source_probabilities a JOIN name_source_probabilities b ON a.row_key IS NOT DISTINCT FROM b.row_key
)
SELECT source_a, source_b, count(x) AS n_pairs, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs GROUP BY source_a, source_b
