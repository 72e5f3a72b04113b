-- The actions that link an examiner to an application.
-- uses: distinct_actions
SELECT action_id, examiner_id, appl_id FROM distinct_actions WHERE examiner_id IS NOT NULL AND appl_id IS NOT NULL
