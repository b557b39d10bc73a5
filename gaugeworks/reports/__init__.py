"""Dashboard reports: daily and weekly metrics, rollups, rankings and fast estimates."""
