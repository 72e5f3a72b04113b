-- uses: enriched_patent_inventors, focal_field_patents
WITH careers AS (
    SELECT inventor_id, count(*) AS n_patents, min(patent_date) AS first_date, max(patent_date) AS last_date
    FROM patent_inventors LEFT JOIN patents USING (patent_id)
    GROUP BY inventor_id HAVING bool_or(patent_date > DATE '2020-12-31')
), teams AS (
    SELECT patent_id, count(*) AS n_active FROM patent_inventors JOIN careers USING (inventor_id) GROUP BY patent_id
)
SELECT patent_id, inventor_id, location_id, patent_date, assignee_id, organization, country, county_fips, name_sex, sex,
    n_active AS n_inventors, count(DISTINCT country) OVER (PARTITION BY patent_id) AS n_countries,
    n_patents, first_date, last_date,
    CASE WHEN is_pharma AND is_civil THEN 'both' WHEN is_pharma THEN 'pharma'
        WHEN is_civil THEN 'civil' END AS field_group
FROM enriched_patent_inventors JOIN careers USING (inventor_id) JOIN teams USING (patent_id)
LEFT JOIN focal_field_patents USING (patent_id)
