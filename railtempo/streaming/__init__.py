"""Structured Streaming jobs. Each processes the data that arrived since its last run, updates a table, and stops.

Feed rows can arrive days late and none may be dropped, so a watermark could never safely evict state. The jobs
therefore store their state in the tables themselves, partitioned by date, and each micro-batch reads only the
affected partitions.

Each job has a wrapper taking `(spark, data_dir)` that streams an input table into a temporary lake and
returns the resulting table.
"""
