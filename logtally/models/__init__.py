"""Models trained on the archive: bots, clusters, forecasts, user agent families and outliers."""
