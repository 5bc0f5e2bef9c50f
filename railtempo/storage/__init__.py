"""Parquet tables under a storage root and their overwrite strategies."""
