-- uses: art_unit_loadings
SELECT art_unit, term,
    (row_number() OVER (PARTITION BY art_unit ORDER BY round(loading, 9) DESC, term))::INTEGER AS term_rank,
    loading, n_documents
FROM art_unit_loadings WHERE loading IS NOT NULL QUALIFY term_rank <= 10
