-- The sorted values whose quartiles approx_span_quartiles estimates.
-- uses: event_span_timing, latest_records
SELECT case_metadata.groupArtUnitNumber.value AS art_unit, span, list(days ORDER BY days) AS sorted_days
FROM event_span_timing JOIN latest_records USING (appl_id) WHERE art_unit IS NOT NULL GROUP BY ALL
