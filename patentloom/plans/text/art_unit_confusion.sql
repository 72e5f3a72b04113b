-- uses: abstract_term_matrix, art_unit_documents, art_unit_loadings
WITH scores AS (
    SELECT guid, art_unit AS predicted_unit, sum(term_count * loading) AS score
    FROM abstract_term_matrix JOIN art_unit_loadings USING (term) GROUP BY ALL
), predictions AS (
    SELECT art_unit, predicted_unit
    FROM (SELECT * FROM art_unit_documents, (SELECT DISTINCT art_unit AS predicted_unit FROM art_unit_documents))
    LEFT JOIN scores USING (guid, predicted_unit)
    QUALIFY row_number() OVER (PARTITION BY guid ORDER BY round(coalesce(score, 0), 9) DESC, predicted_unit) = 1
)
SELECT art_unit, predicted_unit, count(*) AS n_documents, count(*) / sum(count(*)) OVER (PARTITION BY art_unit) AS share
FROM predictions GROUP BY art_unit, predicted_unit
