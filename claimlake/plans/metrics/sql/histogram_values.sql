-- Quantiles of the two duration histograms at each minute.
WITH buckets AS (
    SELECT
        *,
        field(labels, if(starts_with(metric_name, 'table'), 'table', 'topic')) AS subject,
        if(field(labels, 'le') = '+Inf', 'inf', number_text(field(labels, 'le')))::DOUBLE AS bound
    FROM series_at_minutes
    WHERE minutes = 5 AND rate IS NOT NULL AND ends_with(metric_name, '_duration_seconds_bucket')
), sums AS (
    SELECT metric_name, instance_id, subject, window_end, bound, max(sum(rate)) OVER (
        PARTITION BY metric_name, instance_id, subject, window_end ORDER BY bound
    ) AS reached
    FROM buckets
    WHERE subject IS NOT NULL AND bound IS NOT NULL
    GROUP BY metric_name, subject, window_end, bound, ROLLUP (instance_id)
), histograms AS (
    SELECT
        metric_name, instance_id, subject, window_end,
        list_prepend(0, list(bound ORDER BY bound)) AS bounds,
        list_prepend(0, list(reached ORDER BY bound)) AS rates,
        max(reached) AS total_rate
    FROM sums
    GROUP BY 1, 2, 3, 4
    HAVING isinf(max(bound)) AND isfinite(min(bound)) AND total_rate > 0
), ranked AS (
    SELECT *, 1 + len([rate FOR rate IN rates IF rate < share * total_rate]) AS place
    FROM (SELECT *, unnest([0.5, 0.95, 0.99]::DOUBLE[]) AS share FROM histograms)
)
SELECT metric_name, instance_id, subject, window_end, total_rate, share, if(
    isinf(bounds[place]),
    bounds[place - 1],
    bounds[place - 1] + (bounds[place] - bounds[place - 1])
        * (share * total_rate - rates[place - 1]) / (rates[place] - rates[place - 1])
) AS quantile
FROM ranked
