"""Reports on ingestion, sea conditions, sensors, forecasts and forecast errors."""
