-- uses: cpc_memberships, field_contrast_cohort
WITH cohort AS (SELECT patent_id, sex, field_title = 'Pharmaceuticals' AS is_pharma FROM field_contrast_cohort),
shares AS (
    SELECT class_id, title,
        100 * count(DISTINCT patent_id) FILTER (is_pharma)
            / (SELECT nullif(count(DISTINCT patent_id), 0) FROM cohort WHERE is_pharma) AS pharma_pct,
        100 * count(DISTINCT patent_id) FILTER (NOT is_pharma)
            / (SELECT nullif(count(DISTINCT patent_id), 0) FROM cohort WHERE NOT is_pharma) AS civil_pct,
        100 * count(*) FILTER (sex = 'F') / (SELECT nullif(count(*), 0) FROM cohort WHERE sex = 'F') AS female_pct,
        100 * count(*) FILTER (sex = 'M') / (SELECT nullif(count(*), 0) FROM cohort WHERE sex = 'M') AS male_pct
    FROM cohort JOIN cpc_memberships USING (patent_id)
    LEFT JOIN (SELECT * FROM class_catalog WHERE scheme = 'cpc') USING (class_id)
    GROUP BY class_id, title
)
SELECT class_id, title, pharma_pct, civil_pct, pharma_pct - civil_pct AS field_difference,
    female_pct, male_pct, female_pct - male_pct AS sex_difference
FROM shares
