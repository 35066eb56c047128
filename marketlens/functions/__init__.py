"""Column expressions used by the jobs: event time, calendar buckets, text."""
