-- uses: class_file_assignments, sexed_teams
WITH counts AS (
    SELECT CASE class_column
            WHEN 'field_id' THEN 'wipo' WHEN 'group_id' THEN 'cpc' WHEN 'section' THEN 'ipc'
            WHEN 'subcategory_id' THEN 'nber' ELSE 'uspc'
        END AS scheme,
        class_id, count(*) AS n_assignments, count(*) FILTER (place = 0) AS n_primary,
        count(DISTINCT patent_id) FILTER (has_female) AS any_female,
        count(DISTINCT patent_id) FILTER (NOT has_female) AS no_female
    FROM class_file_assignments LEFT JOIN sexed_teams USING (patent_id) GROUP BY ALL
)
SELECT scheme, class_id, title, n_assignments, n_primary, any_female, no_female,
    100 * any_female / nullif(sum(any_female) OVER (PARTITION BY scheme), 0) AS any_female_pct,
    100 * no_female / nullif(sum(no_female) OVER (PARTITION BY scheme), 0) AS no_female_pct,
    any_female_pct - no_female_pct AS difference
FROM counts LEFT JOIN class_catalog USING (scheme, class_id)
