"""Published staging models, marts and their data quality tests."""
