"""Enrichment of payment reports into transaction records."""
