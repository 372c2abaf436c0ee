-- Each series' last reading and rate in consecutive five-minute windows.
SELECT * FROM series_at_minutes WHERE minutes = 5 AND window_end = next_multiple(window_end, 300)
