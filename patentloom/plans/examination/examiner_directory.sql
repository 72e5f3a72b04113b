-- uses: examiner_name_in_text, examiner_name_signed
WITH named AS (
    SELECT action_id, intext, signed_name,
        coalesce(a.examiner_id, 'NA' || row_number() OVER (PARTITION BY a.examiner_id ORDER BY action_id)) AS id
    FROM examiner_name_in_text a JOIN examiner_name_signed USING (action_id)
)
SELECT id AS examiner_id, first(intext ORDER BY length(intext) DESC NULLS LAST, action_id) AS intext,
    first(signed_name ORDER BY length(signed_name) DESC NULLS LAST, action_id) AS signed_name, count(*) AS n_actions
FROM named GROUP BY id
