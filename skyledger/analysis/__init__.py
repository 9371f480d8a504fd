"""Descriptive analyses: chart data, climate statistics, weather events and network-wide metrics."""
