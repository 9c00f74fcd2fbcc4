"""DataFrame-to-DataFrame operators: standardization, merges, history, checks, statistics."""
