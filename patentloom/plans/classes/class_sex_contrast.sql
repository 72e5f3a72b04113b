-- uses: sexed_teams
WITH counts AS (
    SELECT scheme, class_id, count(DISTINCT patent_id) FILTER (has_female) AS any_female,
        count(DISTINCT patent_id) FILTER (NOT has_female) AS no_female
    FROM patent_classes LEFT JOIN sexed_teams USING (patent_id) WHERE class_id IS NOT NULL GROUP BY ALL
)
SELECT scheme, class_id, title, any_female, no_female,
    100 * any_female / nullif(sum(any_female) OVER (PARTITION BY scheme), 0) AS any_female_pct,
    100 * no_female / nullif(sum(no_female) OVER (PARTITION BY scheme), 0) AS no_female_pct,
    any_female_pct - no_female_pct AS difference
FROM counts LEFT JOIN class_catalog USING (scheme, class_id)
