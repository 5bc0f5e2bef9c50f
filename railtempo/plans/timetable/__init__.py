"""Reports on the planned service."""
