-- uses: application_timing_summary, latest_records
SELECT appl_id, fetched_at, case_metadata.applicationStatusCategory AS status, classification_days, first_action_days,
    n_actions, any_accept
FROM latest_records JOIN application_timing_summary USING (appl_id)
