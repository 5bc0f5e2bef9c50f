"""Declarative column-level data quality tests."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtempo.operators.joins import lookup_join


@dataclass(frozen=True)
class DataTest:
    """A column constraint: `unique` (no duplicate non-null values) or `not_null` (no null values)."""

    kind: Literal["unique", "not_null"]
    column: str

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.column}"


def find_duplicate_values(
    df: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the duplicated non-null values of `column` in each `by` group, with their `count`."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(*by, column)
        .count()
        .filter(F.col("count") > 1)
    )


def summarize(
    df: DataFrame, tests: Sequence[DataTest], by: Sequence[str] = ()
) -> DataFrame:
    """Return one result per test and `by` group. `failures` counts distinct duplicated values or rows with a null."""
    results = []
    if not_null_tests := [test for test in tests if test.kind == "not_null"]:
        null_counts = df.groupBy(*by).agg(
            *(
                F.count_if(F.isnull(test.column)).alias(test.name)
                for test in not_null_tests
            )
        )
        results.append(
            null_counts.unpivot(
                list(by),
                [test.name for test in not_null_tests],
                "test_name",
                "failures",
            )
        )
    for test in tests:
        if test.kind == "unique":
            value_counts = df.groupBy(*by, test.column).agg(
                F.count(test.column).alias("copies")
            )
            duplicate_counts = value_counts.groupBy(*by).agg(
                F.count_if(F.col("copies") > 1).alias("failures")
            )
            results.append(
                duplicate_counts.select(
                    *by, F.lit(test.name).alias("test_name"), "failures"
                )
            )
    return reduce(DataFrame.unionByName, results).withColumn(
        "passed", F.col("failures") == 0
    )


def find_failing_rows(
    df: DataFrame, tests: Sequence[DataTest], by: Sequence[str] = ()
) -> DataFrame:
    """Return each failing row once per failed test, with `test_name` as the first column."""

    def find_failures(test: DataTest) -> DataFrame:
        if test.kind == "unique":
            failing_rows = lookup_join(
                df,
                find_duplicate_values(df, test.column, by),
                [*by, test.column],
                "left_semi",
            )
        else:
            failing_rows = df.filter(F.isnull(test.column))
        return failing_rows.select(F.lit(test.name).alias("test_name"), *df.columns)

    return reduce(DataFrame.unionByName, map(find_failures, tests))
