SELECT * EXCLUDE (kind) RENAME (scope AS subject) FROM minute_firings WHERE kind = 'latency'
