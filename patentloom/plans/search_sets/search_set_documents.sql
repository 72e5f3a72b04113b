-- uses: document_words
SELECT guid, replace(application_number, '/', '') AS appl_id,
    list_has_any(abstract_words, ['pharmaceutical', 'pharmaceuticals']) AS in_pharmaceutical,
    len(list_filter(cpc_codes, lambda c: c LIKE 'F01_%')) > 0 AS in_mechanical
FROM document_words WHERE source_db = 'US-PGPUB' AND (in_pharmaceutical OR in_mechanical)
