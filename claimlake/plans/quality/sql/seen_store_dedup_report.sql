WITH dropped AS (
    SELECT event.trace_id, event.enqueued_at, max(kept.enqueued_at) AS kept_at
    FROM estimate_candidates AS event
    JOIN kept_estimates AS kept ON kept.trace_id = event.trace_id AND kept.arrival <= event.arrival
    GROUP BY event.trace_id, event.enqueued_at, event.arrival
    HAVING max(kept.arrival) < event.arrival
)
SELECT
    enqueued_at::DATE AS drop_date,
    CASE
        WHEN date_trunc('minute', kept_at) = date_trunc('minute', enqueued_at) THEN 'batch'
        WHEN kept_at::DATE = enqueued_at::DATE THEN 'memory'
        ELSE 'store'
    END AS caught_by,
    count(*) AS dropped,
    count(DISTINCT trace_id) AS distinct_traces,
    list_sort(list(DISTINCT trace_id))[1:10] AS sample_trace_ids
FROM dropped
GROUP BY 1, 2
