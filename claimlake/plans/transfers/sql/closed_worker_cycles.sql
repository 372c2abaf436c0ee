SELECT worker_id, cycle_start, succeeded, failed, skipped
FROM worker_cycle_stats
WHERE cycle_start + INTERVAL 630 SECONDS <= (SELECT max(finished_at) FROM transfer_attempts)
