SELECT file_name, string_split(string_split(file_name, '/')[-1], '.')[1] AS file_id, file_kind, request_key,
    length(file_text) AS n_chars, sha256(file_text) AS text_hash
FROM landed_files
