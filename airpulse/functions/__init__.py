"""Column functions: AQI scoring, row keys, text cleanup and geography."""
