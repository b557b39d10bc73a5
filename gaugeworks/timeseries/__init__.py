"""Per-sensor time series analysis: outages, stuck values, outliers, drift, baselines and resampling."""
