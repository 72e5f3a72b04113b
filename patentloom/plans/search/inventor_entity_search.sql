-- uses: entity_search, inventor_entity_table
SELECT * EXCLUDE (male_flag), row_number() OVER (ORDER BY num_patents DESC, inventor_id) AS result_no
FROM inventors JOIN inventor_entity_table USING (inventor_id)
WHERE inventor_id IN (SELECT unnest(inventor_ids) FROM entity_search WHERE query_name = 'any')
