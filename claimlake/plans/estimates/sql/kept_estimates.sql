-- The candidates that are no repeats: each is the first a day or more after the last one kept.
WITH RECURSIVE chain AS (
    SELECT trace_id, min(arrival) AS arrival, min(enqueued_at) AS kept_at
    FROM estimate_candidates
    GROUP BY trace_id
    UNION ALL
    SELECT trace_id, min(later.arrival), min(later.enqueued_at)
    FROM chain JOIN estimate_candidates AS later USING (trace_id)
    WHERE later.enqueued_at >= kept_at + INTERVAL 24 HOUR
    GROUP BY trace_id
)
SELECT * FROM estimate_candidates SEMI JOIN chain USING (arrival)
