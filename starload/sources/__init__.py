"""Readers for the feeds: staged Parquet tables, the delivery manifest and raw JSON Lines."""
