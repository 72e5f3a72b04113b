-- uses: sexed_teams
WITH listed AS (
    SELECT DISTINCT patent_id, has_female, year(patent_date)::INTEGER AS grant_year, class_id
    FROM sexed_teams JOIN patents USING (patent_id) JOIN patent_classes USING (patent_id)
    WHERE scheme = 'uspc' AND class_id IS NOT NULL AND patent_date IS NOT NULL
), counts AS (
    SELECT grant_year, class_id, count(*) FILTER (has_female) AS any_female,
        count(*) FILTER (NOT has_female) AS no_female
    FROM (SELECT * FROM (SELECT DISTINCT grant_year FROM listed), (SELECT DISTINCT class_id FROM listed))
    LEFT JOIN listed USING (grant_year, class_id) GROUP BY ALL
), totals AS (
    SELECT grant_year, sum(any_female) AS all_any, sum(no_female) AS all_no FROM counts GROUP BY ALL
)
SELECT grant_year, class_id, any_female, no_female,
    if(all_any = 0, 0, 100 * any_female / all_any) AS any_female_pct,
    if(all_no = 0, 0, 100 * no_female / all_no) AS no_female_pct,
    if(all_any = 0 OR all_no = 0, 0, any_female_pct - no_female_pct) AS difference
FROM counts JOIN totals USING (grant_year)
