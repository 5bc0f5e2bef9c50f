"""Reports on data quality issues in the loaded tables and their impact on delay metrics."""
