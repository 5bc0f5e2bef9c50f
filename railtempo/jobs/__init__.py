"""Batch jobs that write to the lake. Every job is safe to rerun after an interruption at any point.

Each job takes a `Lake`, its inputs and the days to process. A companion function taking `(spark, data_dir)` runs
the job against a temporary lake for all days in that directory's input tables and returns the written data.
"""
