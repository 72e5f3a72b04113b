-- uses: document_words
-- Every word of every text field, with its position.
SELECT guid, field_name, unnest(words) AS term, generate_subscripts(words, 1)::INTEGER AS place,
    len(words)::INTEGER AS field_words
FROM (
    SELECT guid, unnest(['invention_title', 'abstract_html', 'claims_html', 'description_html']) AS field_name,
        unnest([title_words, abstract_words, claims_words, description_words]) AS words
    FROM document_words
)
