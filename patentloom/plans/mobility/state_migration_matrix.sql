-- uses: inventor_sex_table, padded_locations
WITH steps AS (
    SELECT inventor_id, state_fips AS to_state,
        lag(state_fips) OVER (PARTITION BY inventor_id ORDER BY patent_date, patent_id, state_fips) AS from_state
    FROM patent_inventors JOIN inventor_sex_table USING (inventor_id) JOIN patents USING (patent_id)
    JOIN padded_locations USING (location_id)
    WHERE name_sex != 'U' AND patent_date IS NOT NULL AND state_fips IS NOT NULL
), flows AS (
    SELECT from_state, to_state, count(*) AS moves, count(DISTINCT inventor_id) AS n_inventors,
        (sum(count(*)) OVER (PARTITION BY from_state))::BIGINT AS from_total
    FROM steps WHERE from_state != to_state GROUP BY from_state, to_state
)
SELECT *, (dense_rank() OVER (ORDER BY from_total DESC, from_state))::INTEGER AS from_rank,
    from_total > 10000 AND to_state IN (SELECT from_state FROM flows WHERE from_total > 10000) AS is_major
FROM flows
