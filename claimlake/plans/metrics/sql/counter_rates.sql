SELECT * EXCLUDE (minutes) FROM rates_at_samples WHERE minutes = 5 AND sample_count > 1
