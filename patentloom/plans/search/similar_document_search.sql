-- uses: seed_set_search, placed_words, document_words
WITH hits AS (
    SELECT guid, term, count(*) AS f, guid IN (SELECT guid FROM seed_set_search) AS is_example
    FROM placed_words GROUP BY guid, term
), sizes AS (
    SELECT count(*) AS n_examples, (SELECT count(*) FROM document_words) - count(*) AS n_others FROM seed_set_search
), weights AS (
    SELECT term, r, ln(((r + 0.5) / (n_examples - r + 0.5)) / ((s + 0.5) / (n_others - s + 0.5))) AS weight
    FROM (SELECT term, count_if(is_example)::DOUBLE AS r, count_if(NOT is_example)::DOUBLE AS s FROM hits GROUP BY term),
        sizes
    WHERE r > 0 AND s > 0
), telling AS (
    FROM weights WHERE weight > 0 ORDER BY round(r * weight, 9) DESC, term LIMIT 25
), lengths AS (
    SELECT guid, source_db, date_published, invention_title,
        len(all_words) / avg(len(all_words)) OVER () AS relative_length
    FROM document_words
), scores AS (
    SELECT guid, source_db, date_published, invention_title, string_agg(term, ' ' ORDER BY term) AS shared_terms,
        sum(weight * 2.2 * f / (f + 0.3 + 0.9 * relative_length)) AS score
    FROM hits JOIN telling USING (term) JOIN lengths USING (guid)
    WHERE NOT is_example
    GROUP BY ALL
)
SELECT guid, row_number() OVER (ORDER BY round(score, 9) DESC, guid) AS result_no, score, shared_terms, source_db,
    date_published, invention_title
FROM scores
