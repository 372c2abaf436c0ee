"""Table maintenance: filtered and incremental reads, schema evolution, merges and cleanups."""
