"""Pipeline health monitoring based on the run log."""
