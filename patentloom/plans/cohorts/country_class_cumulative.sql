-- uses: active_inventor_cohort, country_class_shares
WITH countries AS (
    SELECT country FROM active_inventor_cohort GROUP BY country
    QUALIFY count(*) > 100000 OR row_number() OVER (ORDER BY count(*) DESC, country) <= 9
), grid AS (
    SELECT country, class_id, coalesce(female_pct, 0) AS female_pct, coalesce(male_pct, 0) AS male_pct
    FROM (SELECT * FROM countries, (SELECT DISTINCT class_id FROM country_class_shares))
    LEFT JOIN country_class_shares USING (country, class_id)
), ranks AS (
    SELECT class_id, (row_number() OVER (ORDER BY round(avg(female_pct), 9) DESC, class_id))::INTEGER AS class_rank
    FROM grid GROUP BY class_id
)
SELECT country, class_id, class_rank, sum(female_pct) OVER so_far AS female_cum_pct,
    sum(male_pct) OVER so_far AS male_cum_pct, female_cum_pct - male_cum_pct AS difference
FROM grid JOIN ranks USING (class_id) WHERE class_rank <= 20
WINDOW so_far AS (PARTITION BY country ORDER BY class_rank)
