-- Every distinct document as a store keeps it.
SELECT DISTINCT guid, source_db, coalesce(application_number, 'N/A') AS application_number,
    coalesce(invention_title, 'N/A') AS invention_title,
    if(assignee_names IS NULL, 'N/A', coalesce(list_aggregate(assignee_names, 'string_agg', '; '), ''))
        AS assignee_names,
    regexp_replace(
        regexp_replace(ifnull(COLUMNS('_html$'), 'N/A'), '\[(\d+)\]', 'SECID SEC\1', 'g'),
        '<figref idref="([^"]+)">FIG\. (\d+)</figref>', 'FIGREF FIGTYPE\1 FIGID\2', 'g'
    )
FROM publications
