-- uses: document_words
WITH fields AS (
    SELECT guid, unnest(['invention_title', 'abstract_html', 'claims_html', 'description_html']) AS field_name,
        unnest([title_words, abstract_words, claims_words, description_words]) AS words
    FROM document_words
), tokens AS (
    SELECT guid, field_name, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM fields
)
SELECT guid, field_name, count(*) AS n_pairs, min(a.place)::INTEGER AS first_position
FROM tokens a JOIN tokens b USING (guid, field_name)
WHERE a.word = 'wet' AND b.word = 'silicon' AND b.place - a.place BETWEEN 1 AND 4 GROUP BY ALL
