-- uses: cleaned_documents
WITH requests AS (SELECT case_metadata.patentPublicationIdentification.publicationNumber AS id FROM exam_records)
SELECT * FROM cleaned_documents
WHERE regexp_matches(guid, '[A-Z]{2}-\d+-[A-Z]\d+')
    AND guid IN (SELECT if(contains(id, '-'), id, regexp_replace(id, '(\d+)', '-\1-')) FROM requests)
