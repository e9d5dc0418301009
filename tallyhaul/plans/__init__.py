"""Jobs that persist their results: the refresh, its stages, merges and incremental loads."""
