"""Hourly load forecasts and backtests. All take the output of ``hourly.aggregate_hourly_loads``."""
