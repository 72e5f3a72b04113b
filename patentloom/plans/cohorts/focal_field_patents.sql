-- The patents of the two focal fields.
SELECT patent_id, bool_or(title = 'Pharmaceuticals') AS is_pharma, bool_or(title = 'Civil engineering') AS is_civil
FROM patent_classes JOIN class_catalog USING (scheme, class_id)
WHERE scheme = 'wipo' AND title IN ('Pharmaceuticals', 'Civil engineering') GROUP BY patent_id
