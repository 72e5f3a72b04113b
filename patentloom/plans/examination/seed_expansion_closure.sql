-- uses: examiner_links, seed_set_search
WITH RECURSIVE reached(appl_id, hops) USING KEY (appl_id) AS (
    SELECT DISTINCT replace(application_number, '/', ''), 0 FROM seed_set_search WHERE application_number IS NOT NULL
    UNION ALL
    SELECT DISTINCT onward.appl_id, hops + 1
    FROM (SELECT DISTINCT examiner_id, hops FROM reached JOIN examiner_links USING (appl_id))
    JOIN examiner_links onward USING (examiner_id)
    WHERE onward.appl_id NOT IN (SELECT appl_id FROM recurring.reached)
)
SELECT * FROM reached
