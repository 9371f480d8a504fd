"""Daily weather data sources: input tables, the archive API and CSV files."""
