"""Statistical models: forecasts, trends, extreme values, climate clusters and anomaly patterns."""
