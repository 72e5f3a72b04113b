-- uses: enriched_patent_inventors, focal_field_patents
SELECT patent_id, inventor_id, location_id, if(is_pharma, 'Pharmaceuticals', 'Civil engineering') AS field_title,
    patent_date, assignee_id, organization, country, name_sex, flag_sex, sex, n_inventors, n_countries
FROM enriched_patent_inventors JOIN focal_field_patents USING (patent_id) WHERE is_pharma != is_civil
