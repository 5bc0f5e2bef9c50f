"""Shared rule evaluation and findings schema: the rule a download violates, an occurrence count and an example."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERROR, WARNING = "error", "warning"
DOWNLOAD_ID = "download_id"


@dataclass(frozen=True)
class Rule:
    """A validation rule. `broken` is a SQL predicate that is true for rows that violate it."""

    severity: str
    name: str
    broken: str


def error(name: str, condition: str) -> Rule:
    return Rule(ERROR, name, condition)


def warning(name: str, condition: str) -> Rule:
    return Rule(WARNING, name, condition)


def non_null_count_sql(*columns: str) -> str:
    """Return a SQL expression that counts how many of the given columns are non-null."""
    return "(" + " + ".join(f"int({column} IS NOT NULL)" for column in columns) + ")"


def check(
    df: DataFrame,
    subject: str | Column,
    *rules: Rule,
    example: str = "NULL",
    weight: str = "1",
) -> DataFrame:
    """Evaluate the rules in a single pass and return one finding per row and violated rule.

    `subject` names the file or field. `example` is a SQL expression for the offending value, and `weight` is a SQL
    expression for the number of occurrences each row represents.
    """
    stack_args = ", ".join(
        f"'{rule.severity}', '{rule.name}', {rule.broken}" for rule in rules
    )
    return (
        df.filter(" OR ".join(f"({rule.broken})" for rule in rules))
        .select(
            DOWNLOAD_ID,
            F.expr(f"stack({len(rules)}, {stack_args}) AS (severity, rule, broken)"),
            F.lit(subject).alias("subject"),
            F.expr(f"bigint({weight}) AS occurrences"),
            F.expr(f"string({example}) AS example"),
        )
        .filter("broken")
        .drop("broken")
    )


def union_findings(*findings: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, findings)
