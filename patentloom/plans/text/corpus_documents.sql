-- The documents of the text analyses.
SELECT DISTINCT guid, application_number, replace(application_number, '/', '') AS appl_id, date_published, abstract_html
FROM publications WHERE source_db = 'US-PGPUB'
