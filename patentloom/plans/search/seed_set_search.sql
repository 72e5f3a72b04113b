-- uses: document_words
SELECT guid, application_number, date_published, invention_title,
    min(date_published) OVER () AS set_first_date, max(date_published) OVER () AS set_last_date
FROM document_words
WHERE source_db = 'US-PGPUB' AND len(list_filter(cpc_codes, lambda c: starts_with(c, 'G01W'))) > 0
    AND regexp_matches(' ' || array_to_string(abstract_words, ' ') || ' ', ' global warming | climate change ')
