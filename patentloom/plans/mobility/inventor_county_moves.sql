-- uses: active_inventor_cohort
WITH steps AS (
    SELECT inventor_id, row_number() OVER career AS step_no, sex, patent_date AS move_date,
        lag(county_fips) OVER career AS from_county, county_fips AS to_county,
        lag(patent_id) OVER career AS from_patent, patent_id AS to_patent,
        lag(assignee_id) OVER career AS from_assignee, assignee_id AS to_assignee
    FROM active_inventor_cohort WHERE sex != 'U' AND county_fips IS NOT NULL AND patent_date IS NOT NULL
    WINDOW career AS (PARTITION BY inventor_id ORDER BY patent_date, patent_id, county_fips)
)
SELECT inventor_id, (row_number() OVER (PARTITION BY inventor_id ORDER BY step_no))::INTEGER AS move_no,
    * EXCLUDE (inventor_id, step_no)
FROM steps WHERE from_county != to_county
