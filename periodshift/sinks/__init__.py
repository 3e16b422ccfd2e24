"""Writing report tables, CSV snapshots and per-metric exports."""
