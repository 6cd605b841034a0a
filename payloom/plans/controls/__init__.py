"""Reconciliations and data quality checks for the feeds and the enriched records."""
