-- uses: corpus_documents
WITH tokens AS (
    SELECT guid, lower(unnest(regexp_extract_all(regexp_replace(abstract_html, '<[^>]*>', ' ', 'g'), '\p{L}+'))) AS term
    FROM corpus_documents
)
SELECT guid, term, count(*)::INTEGER AS term_count, count(*) OVER (PARTITION BY term) AS doc_count,
    term_count * ln((SELECT count(*) FROM corpus_documents) / doc_count) AS tf_idf
FROM tokens
WHERE term NOT IN string_split('a an and are as at by each for from in is it of on or that the to which with', ' ')
GROUP BY guid, term QUALIFY doc_count >= 2
