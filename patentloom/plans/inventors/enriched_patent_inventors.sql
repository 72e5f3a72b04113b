-- uses: inventor_sex_table, padded_locations
WITH owners AS (
    SELECT * FROM patent_assignees WHERE sequence_no = 0 AND organization IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY assignee_id NULLS LAST, organization,
        assignee_type NULLS LAST) = 1
), links AS (
    SELECT *, count(*) OVER (PARTITION BY patent_id) AS n_inventors FROM patent_inventors
)
SELECT patent_id, inventor_id, location_id, patent_type, patent_date, kind_code, num_claims, withdrawn,
    assignee_id, organization, assignee_type, coalesce(country, 'US') AS country, county_fips,
    coalesce(name_sex, 'U') AS name_sex, coalesce(flag_sex, 'U') AS flag_sex, coalesce(sex, 'U') AS sex, n_inventors,
    count(DISTINCT coalesce(country, 'US')) OVER (PARTITION BY patent_id) AS n_countries
FROM links JOIN padded_locations USING (location_id) LEFT JOIN patents USING (patent_id)
LEFT JOIN owners USING (patent_id) LEFT JOIN inventor_sex_table USING (inventor_id)
