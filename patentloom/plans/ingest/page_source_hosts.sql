SELECT page_id, nullif(lower(
    regexp_replace(regexp_replace(regexp_extract(url, '://([^/?#]*)', 1), '(?s)^.*@', ''), ':\d+$', '')
), '') AS host
FROM pages
