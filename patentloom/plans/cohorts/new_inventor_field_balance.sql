-- uses: field_contrast_cohort
WITH firsts AS (
    SELECT * FROM field_contrast_cohort WHERE patent_date IS NOT NULL AND sex != 'U'
    QUALIFY row_number() OVER (PARTITION BY inventor_id ORDER BY patent_date, patent_id) = 1
)
SELECT year(patent_date)::INTEGER AS grant_year, sex, count(*) FILTER (field_title = 'Pharmaceuticals') AS pharma,
    count(*) FILTER (field_title = 'Civil engineering') AS civil, 100 * (pharma - civil) / (pharma + civil) AS balance
FROM firsts GROUP BY grant_year, sex
