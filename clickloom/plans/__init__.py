"""Multi-step pipelines with persisted output: loads, merges, the backfill and the daily refresh."""
