-- uses: search_set_documents, search_set_inventor_table
SELECT group_name, (
        SELECT count(DISTINCT guid) FROM search_set_documents
        WHERE group_name = 'all' OR if(group_name = 'mechanical', in_mechanical, in_pharmaceutical)
    ) AS n_results,
    count(appl_id) AS n_inventor_rows, count(DISTINCT guid) AS n_applications, count(DISTINCT full_name) AS n_inventors
FROM (VALUES ('pharmaceutical'), ('mechanical'), ('all')) AS groups(group_name)
LEFT JOIN search_set_inventor_table ON group_name IN (search_set, 'all')
GROUP BY group_name
