"""Generic DataFrame operators with no buoy- or forecast-specific logic."""
