-- uses: active_inventor_cohort, inventor_county_moves
WITH counts AS (
    SELECT to_assignee AS assignee_id,
        (SELECT min(organization) FROM active_inventor_cohort c WHERE c.assignee_id = to_assignee) AS organization,
        count(*) FILTER (sex = 'F') AS female, count(*) FILTER (sex = 'M') AS male,
        count(DISTINCT inventor_id) AS n_inventors
    FROM inventor_county_moves WHERE from_assignee != to_assignee GROUP BY to_assignee
), shares AS (
    SELECT *, 100 * female / greatest(sum(female) OVER (), 1) AS female_pct,
        100 * male / greatest(sum(male) OVER (), 1) AS male_pct, female_pct - male_pct AS difference
    FROM counts
)
SELECT *, row_number() OVER (ORDER BY round(difference, 9) DESC, assignee_id) NOT BETWEEN 21
    AND count(*) OVER () - 20 AS is_extreme
FROM shares
