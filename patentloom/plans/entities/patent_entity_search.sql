-- uses: patent_entity_table
SELECT row_number() OVER (ORDER BY patent_id) AS result_no, *
FROM patent_entity_table
WHERE patent_year >= 2010
    AND patent_id IN (SELECT patent_id FROM patent_classes WHERE scheme = 'cpc' AND class_id = 'G06F' AND sequence_no = 0)
    AND patent_id IN (SELECT patent_id FROM patent_inventors JOIN locations USING (location_id) WHERE country != 'US')
