-- uses: placed_words
SELECT term, guid, field_name, list(place ORDER BY place) AS positions, field_words, doc_count
FROM placed_words JOIN (SELECT term, count(DISTINCT guid) AS doc_count FROM placed_words GROUP BY term) USING (term)
GROUP BY term, guid, field_name, field_words, doc_count
