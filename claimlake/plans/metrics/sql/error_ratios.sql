SELECT * EXCLUDE (minutes)
FROM ratios_at_minutes
WHERE minutes = 5 AND window_end = next_multiple(window_end, 300)
