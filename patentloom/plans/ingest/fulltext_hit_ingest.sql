WITH hits AS (
    SELECT request_key, page_no, unnest(regexp_extract_all(file_text, '(?ms)^<TR><TD.*?</TR>')) AS hit
    FROM landed_files WHERE file_kind = 'hit_page' AND contains(file_text, 'Results of Search')
), parts AS (
    SELECT *, try_cast(regexp_extract(hit, '^<TR><TD[^>]*>\s*(\d+)\s*</TD>', 1) AS INTEGER) AS hit_index,
        regexp_extract_all(hit, '(?s)<A[^>]*>(.*?)</A>', 1) AS links
    FROM hits
)
SELECT request_key, page_no, hit_index, links[1] AS doc_number,
    rtrim(regexp_replace(links[2], '\s+', ' ', 'g'), ' ') AS title
FROM parts WHERE hit_index IS NOT NULL AND len(links) >= 2
