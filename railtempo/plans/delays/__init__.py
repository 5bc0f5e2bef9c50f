"""Reports on observed train delays and punctuality."""
