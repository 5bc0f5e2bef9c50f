"""Check that every report with a `.sql` file returns the same rows as that query run in DuckDB."""

from pathlib import Path

import pytest

import railtempo
from railtempo.reports import discover_reports
from tests.support.compare import assert_rows_equal, run_sql

SQL_FILES = sorted(Path(railtempo.__file__).parent.rglob("*.sql"))


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda file: file.stem)
def test_report_matches_reference_sql(spark, data_dir, sql_file):
    expected_columns, expected_rows = run_sql(sql_file, data_dir)
    result_df = discover_reports()[sql_file.stem](spark, data_dir)
    assert expected_rows, "the tables give this report nothing to find"
    assert result_df.columns == expected_columns
    assert_rows_equal(result_df, expected_rows)


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda file: file.stem)
def test_report_matches_reference_sql_on_dirty_data(spark, dirty_dir, sql_file):
    assert_rows_equal(
        discover_reports()[sql_file.stem](spark, dirty_dir),
        run_sql(sql_file, dirty_dir)[1],
    )
