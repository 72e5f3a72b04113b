-- uses: placed_words
WITH words AS (
    SELECT term, count(DISTINCT guid) AS doc_count FROM placed_words
    WHERE length(term) BETWEEN 4 AND 40 AND regexp_full_match(term, '\p{L}+') GROUP BY term
), shortened AS (
    SELECT term, place, left(term, place - 1) || substr(term, place + 1) AS rest
    FROM (SELECT term, unnest(generate_series(1, length(term))) AS place FROM words)
), neighbours AS (
    SELECT one.term, other.term AS usual_term FROM shortened AS one JOIN shortened AS other USING (place, rest)
    UNION SELECT term, rest FROM shortened
    UNION SELECT rest, term FROM shortened
)
SELECT rare.term, rare.doc_count, usual_term, usual.doc_count AS usual_count
FROM neighbours JOIN words AS rare ON rare.term = neighbours.term JOIN words AS usual ON usual.term = usual_term
WHERE usual.doc_count >= 10 * rare.doc_count
QUALIFY row_number() OVER (PARTITION BY rare.term ORDER BY usual.doc_count DESC, usual_term) = 1
