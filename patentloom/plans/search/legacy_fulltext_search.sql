-- uses: document_words
SELECT guid, source_db, row_number() OVER (PARTITION BY source_db ORDER BY guid) AS hit_index, invention_title
FROM document_words
WHERE source_db IN ('US-PGPUB', 'USPAT') AND list_contains(title_words, 'syringe')
    AND len(list_filter(all_words, lambda w: w = 'sew' OR starts_with(w, 'thread'))) = 0
