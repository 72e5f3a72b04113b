-- uses: distinct_actions
SELECT examiner_id, year(submitted_at)::INTEGER AS action_year, count(*) AS n_actions,
    count(DISTINCT appl_id) AS n_applications, max(submitted_at) AS last_submitted_at
FROM distinct_actions WHERE examiner_id IS NOT NULL AND submitted_at IS NOT NULL GROUP BY ALL
