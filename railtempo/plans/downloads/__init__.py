"""Reports on the raw downloaded archives and feeds, before ingestion."""
