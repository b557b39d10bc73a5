"""Data sources and sinks: date-partitioned CSV folders, device exports and relational databases."""
