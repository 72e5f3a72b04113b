-- The documents of the text analyses that have an art unit.
-- uses: corpus_documents, latest_records
SELECT guid, date_published, case_metadata.groupArtUnitNumber.value AS art_unit
FROM corpus_documents JOIN latest_records USING (appl_id) WHERE art_unit IS NOT NULL
