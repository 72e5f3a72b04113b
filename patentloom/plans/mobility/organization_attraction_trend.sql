-- uses: inventor_county_moves
WITH arrivals AS (
    SELECT to_assignee AS assignee_id, year(move_date) AS move_year, sex
    FROM inventor_county_moves WHERE from_assignee != to_assignee AND year(move_date) BETWEEN 2011 AND 2021
), counts AS (
    SELECT assignee_id, move_year, count(*) FILTER (sex = 'F') AS female, count(*) FILTER (sex = 'M') AS male
    FROM (SELECT assignee_id, unnest(range(2011, 2022)) AS move_year FROM (SELECT DISTINCT assignee_id FROM arrivals))
    LEFT JOIN arrivals USING (assignee_id, move_year) GROUP BY ALL
), series AS (
    SELECT assignee_id, move_year, 100 * female / greatest(sum(female) OVER (PARTITION BY move_year), 1)
        - 100 * male / greatest(sum(male) OVER (PARTITION BY move_year), 1) AS gap,
        if(move_year >= 2018, gap, NULL) AS recent_gap
    FROM counts
), trends AS (
    SELECT assignee_id, bool_and(round(gap, 9) != 0) AS is_steady,
        if(count(DISTINCT round(gap, 9)) > 1, corr(gap, (move_year - 2010) ** 3), NULL) AS overall_trend,
        if(count(DISTINCT round(recent_gap, 9)) > 1, corr(recent_gap, (move_year - 2017) ** 3), NULL) AS recent_trend
    FROM series GROUP BY assignee_id
)
SELECT *,
    if(is_steady, row_number() OVER (
        PARTITION BY is_steady ORDER BY round(abs(overall_trend), 9) DESC NULLS LAST, assignee_id
    ), NULL)::INTEGER AS overall_rank,
    if(is_steady, row_number() OVER (
        PARTITION BY is_steady ORDER BY round(abs(recent_trend), 9) DESC NULLS LAST, assignee_id
    ), NULL)::INTEGER AS recent_rank
FROM trends
