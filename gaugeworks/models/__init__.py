"""Models trained on the readings and the run log. Training and prediction both run as Spark jobs."""
