-- Timing measures as rows, for applications that were acted on. A row of nulls keeps every measure present.
-- uses: application_timing_summary
SELECT appl_id,
    unnest(['classification_days', 'assignment_days', 'first_action_days', 'mean_action_days', 'n_actions']) AS measure,
    unnest([classification_days, assignment_days, first_action_days, mean_action_days, n_actions]) AS y
FROM (SELECT * FROM application_timing_summary WHERE first_action_days IS NOT NULL
    UNION ALL BY NAME SELECT NULL AS appl_id)
