-- uses: recent_state_move_shares
WITH core AS (
    SELECT from_state FROM recent_state_move_shares GROUP BY from_state HAVING round(sum(abs(difference)), 9) > 1
), shares AS (
    SELECT from_state, to_state, coalesce(100 * female / nullif(sum(female) OVER (), 0), 0) AS female_pct,
        coalesce(100 * male / nullif(sum(male) OVER (), 0), 0) AS male_pct
    FROM (SELECT a.from_state, b.from_state AS to_state FROM core a, core b)
    LEFT JOIN recent_state_move_shares USING (from_state, to_state)
)
SELECT *, female_pct - male_pct AS difference,
    median(female_pct - male_pct) OVER (PARTITION BY from_state) AS from_median
FROM shares
