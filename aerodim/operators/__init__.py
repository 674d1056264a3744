"""Row-level operators: quality rules, latest row per key, SCD1 merge, history."""
