-- uses: cleaned_documents
SELECT * FROM cleaned_documents WHERE regexp_matches(guid, '[A-Z]{2}-\d+-[A-Z]\d+')
