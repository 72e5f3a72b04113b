-- uses: active_inventor_cohort
WITH counts AS (
    SELECT assignee_id, min(organization) AS organization, count(DISTINCT patent_id) FILTER (sex = 'F') AS any_female,
        count(DISTINCT patent_id) - any_female AS no_female
    FROM active_inventor_cohort WHERE assignee_id IS NOT NULL GROUP BY assignee_id
), shares AS (
    SELECT *, 100 * any_female / greatest(sum(any_female) OVER (), 1) AS any_female_pct,
        100 * no_female / greatest(sum(no_female) OVER (), 1) AS no_female_pct,
        any_female_pct - no_female_pct AS difference
    FROM counts
)
SELECT *, row_number() OVER (ORDER BY round(difference, 9) DESC, assignee_id) AS org_rank,
    org_rank <= 20 OR org_rank > count(*) OVER () - 20 AS is_extreme
FROM shares
