-- uses: class_schedule_ingest, search_set_inventor_table
WITH counts AS (
    SELECT classification[4:6] AS class_id, count(DISTINCT appl_id) FILTER (search_set = 'mechanical') AS mechanical,
        count(DISTINCT appl_id) FILTER (search_set = 'pharmaceutical') AS pharmaceutical
    FROM search_set_inventor_table WHERE class_id != '' GROUP BY ALL
), scored AS (
    SELECT *, unnest(['mechanical', 'pharmaceutical', 'overlapping']) AS criterion, unnest([
        pharmaceutical - mechanical, mechanical - pharmaceutical,
        abs(mechanical - pharmaceutical) - mechanical - pharmaceutical
    ]) AS score
    FROM counts
)
SELECT criterion, class_id,
    (row_number() OVER (PARTITION BY criterion ORDER BY score, class_id))::INTEGER AS class_rank,
    mechanical, pharmaceutical, class_title
FROM scored LEFT JOIN (SELECT DISTINCT class_id, class_title FROM class_schedule_ingest) USING (class_id)
QUALIFY class_rank <= 10
