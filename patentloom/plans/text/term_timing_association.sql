-- uses: abstract_term_matrix, corpus_documents, timing_measures
WITH outcomes AS (
    SELECT guid, measure, count(*) OVER alike AS n, (y - avg(y) OVER alike) / stddev_pop(y) OVER alike AS z
    FROM corpus_documents JOIN timing_measures USING (appl_id) WHERE y IS NOT NULL
    WINDOW alike AS (PARTITION BY measure) QUALIFY min(y) OVER alike < max(y) OVER alike
), correlations AS (
    SELECT measure, term, sum(term_count * z) / sqrt(n * sum(term_count ** 2) - sum(term_count) ** 2) AS correlation
    FROM abstract_term_matrix JOIN outcomes USING (guid)
    GROUP BY measure, term, n HAVING count(*) < n OR min(term_count) < max(term_count)
)
SELECT measure, term,
    (row_number() OVER (PARTITION BY measure ORDER BY round(correlation, 9) DESC, term))::INTEGER AS term_rank,
    correlation
FROM correlations QUALIFY term_rank <= 45
