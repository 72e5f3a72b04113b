-- The matches of the standing corpus search, before families are merged.
-- uses: document_words
SELECT *, coalesce('family ' || family_id, guid) AS family_key
FROM document_words
WHERE source_db IN ('US-PGPUB', 'USPAT', 'USOCR') AND language_code = 'EN'
    AND list_has_any(all_words, ['photographic', 'photographics']) AND list_has_any(all_words, ['noodle', 'noodles'])
