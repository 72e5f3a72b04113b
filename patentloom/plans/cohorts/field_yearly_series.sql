-- uses: field_contrast_cohort
WITH dated AS (
    SELECT *, patent_date = min(patent_date) OVER (PARTITION BY inventor_id) AS is_first
    FROM field_contrast_cohort WHERE patent_date IS NOT NULL
)
SELECT year(patent_date)::INTEGER AS grant_year,
    count(DISTINCT patent_id) FILTER (field_title = 'Pharmaceuticals') AS pharma_patents,
    count(DISTINCT patent_id) FILTER (field_title = 'Civil engineering') AS civil_patents,
    count(DISTINCT inventor_id) FILTER (is_first AND sex = 'F') AS new_female,
    count(DISTINCT inventor_id) FILTER (is_first AND sex = 'M') AS new_male,
    count(DISTINCT inventor_id) FILTER (is_first AND sex = 'U') AS new_unknown
FROM dated GROUP BY ALL
