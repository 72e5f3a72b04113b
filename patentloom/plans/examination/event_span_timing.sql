-- uses: listed_events
WITH RECURSIVE timeline AS (
    SELECT appl_id, event_date, code,
        (row_number() OVER (PARTITION BY appl_id ORDER BY event_date DESC, listed DESC))::INTEGER AS pos
    FROM listed_events WHERE event_date IS NOT NULL
), spans(span, start_pattern, end_pattern, stop_pattern) AS (VALUES
    ('Initial Classification', '^PGPC$', '^(OI|PG$)', '^DOCK$'),
    ('Art Unit to Examiner', '^DOCK$', '^FWDX$', '^(CTFR|EX\.R|N/=\.)'),
    ('Examiner to Action', '^FWDX$', '^(CT|EX\.R|N/=\.)', '^(DOCK$|A)')
), roles AS (
    SELECT span, code, regexp_matches(code, start_pattern) AS is_start, regexp_matches(code, end_pattern) AS is_end,
        regexp_matches(code, stop_pattern) AS is_stop
    FROM spans, (SELECT DISTINCT code FROM timeline)
), positions AS (
    SELECT appl_id, span, list(pos ORDER BY pos DESC) FILTER (is_start) AS starts, list(pos) FILTER (is_end) AS ends,
        list(pos) FILTER (is_stop) AS stops
    FROM timeline JOIN roles USING (code) GROUP BY ALL
), turns AS (
    SELECT appl_id, span, turn, start_pos,
        list_filter(ends, lambda e: e < start_pos
            AND e > coalesce(list_max(list_filter(stops, lambda s: s < start_pos)), 0)) AS open_ends
    FROM (SELECT *, generate_subscripts(starts, 1) AS turn, unnest(starts) AS start_pos FROM positions)
), walk(appl_id, span, turn, start_pos, end_pos, taken) AS (
    SELECT appl_id, span, 0::BIGINT, NULL::INTEGER, NULL::INTEGER, 2147483647 FROM positions
    UNION ALL
    SELECT t.appl_id, t.span, t.turn, t.start_pos,
        list_max(list_filter(t.open_ends, lambda e: e < coalesce(w.end_pos, w.taken))), coalesce(w.end_pos, w.taken)
    FROM walk w JOIN turns t ON t.appl_id = w.appl_id AND t.span = w.span AND t.turn = w.turn + 1
)
SELECT w.appl_id, span, start_pos, s.event_date AS start_date, s.code AS start_event,
    end_pos, e.event_date AS end_date, e.code AS end_event, (e.event_date - s.event_date)::INTEGER AS days
FROM walk w
JOIN timeline s ON s.appl_id = w.appl_id AND s.pos = start_pos
JOIN timeline e ON e.appl_id = w.appl_id AND e.pos = end_pos
