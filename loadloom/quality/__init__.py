"""Data quality reports on feed defects and the effects of cleaning."""
