-- uses: placed_words, document_words
WITH clauses(query_name, first, second, reach) AS (VALUES
    ('words', 'photographic', NULL, 0), ('words', 'noodle', NULL, 0),
    ('phrases', 'global', 'warming', 1), ('phrases', 'climate', 'change', 1),
    ('near', 'wet', 'silicon', 4),
    ('wildcards', 'thread%', NULL, 0), ('wildcards', 'fib__', NULL, 0)
), hits AS (
    SELECT query_name, first, guid, count(*) AS f, count(*) OVER (PARTITION BY first) AS n
    FROM placed_words AS word JOIN clauses ON term LIKE first
    WHERE second IS NULL OR EXISTS (
        FROM placed_words AS later
        WHERE later.guid = word.guid AND later.field_name = word.field_name AND later.term = second
            AND later.place - word.place BETWEEN 1 AND reach
    )
    GROUP BY query_name, first, guid
), lengths AS (
    SELECT guid, source_db, date_published, invention_title, count(*) OVER () AS n_documents,
        len(all_words) / avg(len(all_words)) OVER () AS relative_length
    FROM document_words
), scores AS (
    SELECT query_name, guid, source_db, date_published, invention_title, sum(f)::BIGINT AS n_hits,
        sum(ln(1 + (n_documents - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * relative_length)) AS score
    FROM hits JOIN lengths USING (guid)
    GROUP BY ALL
)
SELECT query_name, guid, row_number() OVER (PARTITION BY query_name ORDER BY round(score, 9) DESC, guid) AS result_no,
    score, n_hits, source_db, date_published, invention_title
FROM scores
