-- uses: abstract_term_matrix, corpus_documents, seed_set_search
WITH members AS (
    SELECT guid, 1 AS y FROM corpus_documents
    WHERE application_number IN (SELECT application_number FROM seed_set_search)
), cosines AS (
    SELECT term, sum(term_count * y) / sqrt(sum(term_count ** 2)) / sqrt((SELECT count(*) FROM members)) AS similarity
    FROM abstract_term_matrix LEFT JOIN members USING (guid) GROUP BY term
)
SELECT term, (row_number() OVER (ORDER BY round(similarity, 9) DESC, term))::INTEGER AS term_rank, similarity
FROM cosines WHERE similarity > 0 QUALIFY term_rank <= 45
