SELECT * EXCLUDE (instance_id, kind) FROM minute_firings WHERE kind = 'fleet'
