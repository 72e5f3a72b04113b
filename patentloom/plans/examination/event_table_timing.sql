WITH RECURSIVE timeline AS (
    SELECT user_id, ts::DATE AS event_date, event_type AS code, (row_number() OVER (
        PARTITION BY user_id ORDER BY ts DESC, event_id DESC, event_type DESC NULLS FIRST))::INTEGER AS pos
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), spans(span, start_pattern, end_pattern, stop_pattern) AS (VALUES
    ('Signup to Response', '^signup$', '^(purchase|view)$', '^error$'),
    ('Visit to Purchase', '^(click|view)$', '^purchase$', '^signup$')
), roles AS (
    SELECT span, code, regexp_matches(code, start_pattern) AS is_start, regexp_matches(code, end_pattern) AS is_end,
        regexp_matches(code, stop_pattern) AS is_stop
    FROM spans, (SELECT DISTINCT code FROM timeline)
), positions AS (
    SELECT user_id, span, list(pos ORDER BY pos DESC) FILTER (is_start) AS starts, list(pos) FILTER (is_end) AS ends,
        list(pos) FILTER (is_stop) AS stops
    FROM timeline JOIN roles USING (code) GROUP BY ALL
), turns AS (
    SELECT user_id, span, turn, start_pos,
        list_filter(ends, lambda e: e < start_pos
            AND e > coalesce(list_max(list_filter(stops, lambda s: s < start_pos)), 0)) AS open_ends
    FROM (SELECT *, generate_subscripts(starts, 1) AS turn, unnest(starts) AS start_pos FROM positions)
), walk(user_id, span, turn, start_pos, end_pos, taken) AS (
    SELECT user_id, span, 0::BIGINT, NULL::INTEGER, NULL::INTEGER, 2147483647 FROM positions
    UNION ALL
    SELECT t.user_id, t.span, t.turn, t.start_pos,
        list_max(list_filter(t.open_ends, lambda e: e < coalesce(w.end_pos, w.taken))), coalesce(w.end_pos, w.taken)
    FROM walk w JOIN turns t ON t.user_id = w.user_id AND t.span = w.span AND t.turn = w.turn + 1
)
SELECT w.user_id, span, start_pos, s.event_date AS start_date, s.code AS start_event,
    end_pos, e.event_date AS end_date, e.code AS end_event, (e.event_date - s.event_date)::INTEGER AS days
FROM walk w
JOIN timeline s ON s.user_id = w.user_id AND s.pos = start_pos
JOIN timeline e ON e.user_id = w.user_id AND e.pos = end_pos
