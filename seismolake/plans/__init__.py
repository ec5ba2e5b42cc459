"""Load plans: marks and windows, incremental and full loads, backfills and run reports."""
