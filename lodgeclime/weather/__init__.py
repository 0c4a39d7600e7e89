"""Weather readings: validation, daily time series, station health and feed ingestion."""
