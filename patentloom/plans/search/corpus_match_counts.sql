-- uses: corpus_matches
SELECT source_db, count(*) AS n_documents, count(DISTINCT family_key) AS n_families FROM corpus_matches
GROUP BY source_db
