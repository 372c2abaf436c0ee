SELECT *, CASE WHEN row_number() OVER worst <= 10 THEN row_number() OVER worst END::INTEGER
    AS worst_rank
FROM stored_traces
WHERE trace_id IS NOT NULL AND copies > 1
WINDOW worst AS (ORDER BY copies DESC, trace_id)
