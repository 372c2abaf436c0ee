SELECT * EXCLUDE (kind) FROM series_firings WHERE kind = 'gauge'
