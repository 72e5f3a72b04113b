-- Distinct documents with the words of each text field and their CPC codes.
SELECT *, title_words || abstract_words || claims_words || description_words AS all_words
FROM (
    SELECT *, regexp_extract_all(lower(regexp_replace(
        ifnull(COLUMNS('^(?:invention_)?(title|abstract|claims|description)(?:_html)?$'), ''), '<[^>]*>', ' ', 'g'
    )), '[\p{L}\p{N}]+') AS "\1_words",
    list_transform(string_split(concat_ws(';', cpc_inventive, cpc_additional), ';'), lambda c: upper(trim(c, ' ')))
        AS cpc_codes
    FROM (SELECT DISTINCT * FROM publications)
)
