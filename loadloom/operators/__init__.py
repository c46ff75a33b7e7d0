"""Composable DataFrame transformations for keyed time series."""
