"""Exploratory load analysis: summary statistics, temporal patterns and relationships between series."""
