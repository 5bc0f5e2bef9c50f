"""Check that every report runs on empty tables."""

import pytest

from railtempo.reports import discover_reports
from tests.support.build import write_tables

# These reports return one row per test or per model regardless of the input.
FIXED_ROW_COUNTS = {"dq_summary": 4, "gold_build": 4}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", discover_reports())
def test_report_handles_empty_input(spark, empty_dir, name):
    assert len(
        discover_reports()[name](spark, empty_dir).collect()
    ) == FIXED_ROW_COUNTS.get(name, 0)
