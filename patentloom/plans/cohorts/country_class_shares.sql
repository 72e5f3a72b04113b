-- uses: active_inventor_cohort, cpc_memberships
WITH counts AS (
    SELECT country, class_id, count(*) FILTER (sex = 'F') AS female, count(*) FILTER (sex = 'M') AS male
    FROM active_inventor_cohort JOIN cpc_memberships USING (patent_id) WHERE sex != 'U' GROUP BY ALL
)
SELECT *, 100 * female / greatest(sum(female) OVER (PARTITION BY country), 1) AS female_pct,
    100 * male / greatest(sum(male) OVER (PARTITION BY country), 1) AS male_pct
FROM counts
