-- uses: inventor_sex_table, padded_locations
WITH picked AS (
    SELECT inventor_id, name_sex, patent_id, patent_date, location_id
    FROM patent_inventors JOIN inventor_sex_table USING (inventor_id) LEFT JOIN patents USING (patent_id)
    WHERE name_sex != 'U'
    QUALIFY row_number() OVER (
        PARTITION BY inventor_id ORDER BY patent_date DESC NULLS LAST, patent_id DESC, location_id NULLS LAST
    ) = 1
)
SELECT * FROM picked JOIN padded_locations USING (location_id)
