-- uses: inventor_last_location, padded_locations
WITH places AS (
    SELECT location_id, unnest(['country', 'state', 'county']) AS place_level,
        unnest([country, state_fips, county_fips]) AS place
    FROM padded_locations
), counts AS (
    SELECT place_level, place, count(*) FILTER (name_sex = 'F') AS female, count(*) FILTER (name_sex = 'M') AS male
    FROM places LEFT JOIN inventor_last_location USING (location_id) WHERE place IS NOT NULL GROUP BY ALL
)
SELECT *, 100 * female / nullif(sum(female) OVER (PARTITION BY place_level), 0) AS female_pct,
    100 * male / nullif(sum(male) OVER (PARTITION BY place_level), 0) AS male_pct,
    female_pct - male_pct AS difference, female + male AS total, total > 10000 AS is_large,
    if(total > 50000, 100000, total) AS capped_total
FROM counts
