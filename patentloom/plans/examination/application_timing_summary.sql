-- uses: event_span_timing, latest_records
SELECT appl_id, arg_max(days, start_pos) FILTER (span = 'Initial Classification') AS classification_days,
    arg_max(days, start_pos) FILTER (span = 'Art Unit to Examiner') AS assignment_days,
    arg_max(days, start_pos) FILTER (span = 'Examiner to Action') AS first_action_days,
    avg(days) FILTER (span = 'Examiner to Action') AS mean_action_days,
    (count(*) FILTER (span = 'Examiner to Action'))::INTEGER AS n_actions,
    count(*) FILTER (span = 'Examiner to Action' AND end_event NOT IN ('CTNF', 'CTFR')) > 0 AS any_accept
FROM latest_records LEFT JOIN event_span_timing USING (appl_id) GROUP BY appl_id
