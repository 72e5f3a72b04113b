-- uses: inventor_county_moves
WITH counts AS (
    SELECT left(from_county, 2) AS from_state, left(to_county, 2) AS to_state,
        count(*) FILTER (sex = 'F') AS female, count(*) FILTER (sex = 'M') AS male
    FROM inventor_county_moves WHERE move_date > DATE '2018-12-31' GROUP BY ALL
)
SELECT *, 100 * female / greatest(sum(female) OVER (), 1) AS female_pct,
    100 * male / greatest(sum(male) OVER (), 1) AS male_pct, female_pct - male_pct AS difference
FROM counts
