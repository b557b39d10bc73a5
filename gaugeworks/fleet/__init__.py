"""Device fleet analytics: inventory, reporting activity, health and change history."""
