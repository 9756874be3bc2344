"""Column expressions and SQL functions: time buckets, text handling and exact means."""
