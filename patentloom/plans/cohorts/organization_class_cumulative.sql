-- uses: active_inventor_cohort, cpc_memberships, organization_sex_contrast
WITH largest AS (
    SELECT assignee_id, regexp_replace(organization, '(?s)[^A-Za-z].*', '') AS short_name
    FROM organization_sex_contrast ORDER BY any_female + no_female DESC, assignee_id LIMIT 9
), counts AS (
    SELECT assignee_id, class_id, count(*) FILTER (sex = 'F') AS female, count(*) FILTER (sex = 'M') AS male
    FROM active_inventor_cohort JOIN largest USING (assignee_id) JOIN cpc_memberships USING (patent_id)
    WHERE sex != 'U' GROUP BY ALL
), grid AS (
    SELECT assignee_id, short_name, class_id,
        coalesce(100 * female / nullif(sum(female) OVER (PARTITION BY assignee_id), 0), 0) AS female_pct,
        coalesce(100 * male / nullif(sum(male) OVER (PARTITION BY assignee_id), 0), 0) AS male_pct
    FROM (SELECT * FROM largest, (SELECT DISTINCT class_id FROM counts)) LEFT JOIN counts USING (assignee_id, class_id)
), ranks AS (
    SELECT class_id, (row_number() OVER (ORDER BY round(avg(female_pct), 9) DESC, class_id))::INTEGER AS class_rank
    FROM grid GROUP BY class_id
)
SELECT assignee_id, class_id, short_name, class_rank, sum(female_pct) OVER so_far AS female_cum_pct,
    sum(male_pct) OVER so_far AS male_cum_pct, female_cum_pct - male_cum_pct AS difference
FROM grid JOIN ranks USING (class_id) WHERE class_rank <= 20
WINDOW so_far AS (PARTITION BY assignee_id ORDER BY class_rank)
