"""DataFrame plans for the warehouse models and reports.

Most reports have two functions: a DataFrame transformation, and a `(spark, data_dir)` wrapper that applies it to
the input tables in a directory. Where a `.sql` file named after the report exists, it is a reference
implementation in plain DuckDB SQL, and the tests compare the two.
"""
