-- uses: document_words
WITH pieces AS (
    SELECT *, regexp_extract_all(invention_title, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+') AS title_pieces,
        flatten(list_transform(['color', 'fiber', 'vapor', 'colour', 'fibre', 'vapour'], lambda w: [w, w || 's']))
            AS forms
    FROM document_words
)
SELECT guid, coalesce(len(list_filter(title_pieces, lambda p: list_contains(forms, lower(p)))), 0)::INTEGER
    AS title_hits,
    len(list_filter(abstract_words, lambda w: list_contains(forms, w)))::INTEGER AS abstract_hits,
    if(invention_title = '', '', array_to_string(
        list_transform(title_pieces, lambda p: if(list_contains(forms, lower(p)), '<span>' || p || '</span>', p)), ''
    )) AS highlighted_title
FROM pieces WHERE title_hits + abstract_hits > 0
