-- uses: class_sex_contrast
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY scheme ORDER BY round(difference, 9) DESC, class_id) AS place,
        count(*) OVER (PARTITION BY scheme) AS n
    FROM class_sex_contrast
    WHERE difference IS NOT NULL AND (scheme = 'uspc' OR (
        scheme = 'cpc' AND any_female + no_female > 5
        AND class_id IN (SELECT class_id FROM class_catalog WHERE scheme = 'cpc')
    ))
)
SELECT scheme, side, class_id, place::INTEGER AS class_rank, title, any_female, no_female, difference
FROM (SELECT *, 'top' AS side FROM ranked WHERE place <= 20 UNION ALL SELECT *, 'bottom' FROM ranked
    WHERE place > n - 20)
