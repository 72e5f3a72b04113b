WITH RECURSIVE reached(inventor_id, hops) USING KEY (inventor_id) AS (
    SELECT DISTINCT inventor_id, 0 FROM patent_inventors JOIN patents USING (patent_id)
    WHERE patent_date > DATE '2020-12-31'
    UNION ALL
    SELECT DISTINCT onward.inventor_id, hops + 1
    FROM (SELECT DISTINCT patent_id, hops FROM reached JOIN patent_inventors USING (inventor_id))
    JOIN patent_inventors onward USING (patent_id)
    WHERE onward.inventor_id NOT IN (SELECT inventor_id FROM recurring.reached)
)
SELECT * FROM reached
