"""Jobs that write to the warehouse: daily loads, backfills, restarts and repairs."""
