-- The correlation of every term with membership of every art unit.
-- uses: abstract_term_matrix, art_unit_documents
WITH cells AS (SELECT * FROM abstract_term_matrix JOIN art_unit_documents USING (guid)),
terms AS (SELECT term, sum(term_count) AS x, sum(term_count ** 2) AS xx FROM cells GROUP BY term),
units AS (SELECT art_unit, count(*) AS n_documents, sum(count(*)) OVER () AS n FROM art_unit_documents
    GROUP BY art_unit),
together AS (SELECT term, art_unit, sum(term_count) AS xy FROM cells GROUP BY ALL)
SELECT art_unit, term, n_documents,
    (n * coalesce(xy, 0) - x * n_documents)
        / nullif(sqrt((n * xx - x * x) * n_documents * (n - n_documents)), 0) AS loading
FROM (SELECT * FROM terms, units) LEFT JOIN together USING (term, art_unit)
