"""Weighted PageRank by power iteration, accelerated with reduced rank extrapolation (Sidi, 2008)."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtempo.operators.joins import lookup_join
from railtempo.operators.kept import kept_by_key
from railtempo.storage.scratch import materialize_with_metric

ITERATIONS_PER_CHECK = 8

# Columns holding each node's value before and after each iteration, and SQL expressions for the deltas between them.
_ITERATE_COLUMNS = [f"x{iteration}" for iteration in range(ITERATIONS_PER_CHECK + 1)]
_DELTA_EXPRS = [
    f"({next_col} - {prev_col})" for prev_col, next_col in pairwise(_ITERATE_COLUMNS)
]


def _run_power_iterations(links: DataFrame, initial_scores: DataFrame) -> DataFrame:
    iterates = initial_scores.toDF("source", _ITERATE_COLUMNS[0])
    for prev_col, next_col in pairwise(_ITERATE_COLUMNS):
        history_exprs = (
            F.expr(f"max(if(own, {name}, NULL)) AS {name}")
            for name in iterates.columns[1:]
        )
        contributions = links.join(iterates, "source").groupBy(
            F.col("target").alias("source")
        )
        iterates = contributions.agg(
            *history_exprs, F.expr(f"1 + sum(share * {prev_col}) AS {next_col}")
        )
    return iterates


def _extrapolation_weights(gram_entries: Sequence[float]) -> list[np.ndarray]:
    """Return two weightings of the iterates: the last one alone, and the combination that minimizes the residual."""
    gram = np.reshape(gram_entries, (ITERATIONS_PER_CHECK, -1))
    identity = np.eye(ITERATIONS_PER_CHECK)
    last_only = identity[-1]
    directions = identity[:-1] - identity[-1]
    coefficients = np.linalg.lstsq(
        directions @ gram @ directions.T, -directions @ gram @ last_only, rcond=None
    )[0]
    return [last_only, last_only + coefficients @ directions]


def _weighted_sum(weights: np.ndarray, terms: Sequence[str]) -> Column:
    return sum(
        F.expr(term) * weight for term, weight in zip(terms, weights.tolist()) if weight
    )


def _convergence_stats(weights: np.ndarray) -> Column:
    residual = F.abs(_weighted_sum(weights, _DELTA_EXPRS))
    score = _weighted_sum(weights, _ITERATE_COLUMNS[1:])
    return F.struct(
        F.sum(residual).alias("all_moves"),
        F.max(residual).alias("greatest_move"),
        F.sum(score).alias("total"),
    )


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    relative_error: float = 1e-3,
) -> DataFrame:
    """Compute the PageRank `score` of each `node`. `edges` has `source`, `target` and `weight`, and no self-loops.

    A dangling node distributes its score uniformly, just as the random jump does. Normalizing the solution of
    `x = 1 + damping * received(x)` to sum to 1 therefore gives the scores, and no iteration needs a global sum.
    Once no `x` changes by more than `e` in an iteration, each is within a factor `1 +/- e` of that solution,
    which bounds the error of every individual score.

    The update is linear, so a weighted combination of iterations is also a valid iteration. The extrapolated values
    are used only if their L1 residual is smaller than the last iterate's, so convergence is never slower than the
    damping factor guarantees.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    transitions = lookup_join(edges, out_weights, "source").select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("total")).alias("share"),
        F.lit(False).alias("own"),
    )
    # Zero-weight self-loops keep every node in the result and carry its earlier iterates forward.
    self_loops = nodes.select("node", "node", F.lit(0.0), F.lit(True))
    links, link_count = materialize_with_metric(
        transitions.union(self_loops), F.count("*")
    )
    scores = nodes.select("node", F.lit(1 / (1 - damping)).alias("score"))
    if not link_count:
        return scores

    gram_expr = F.array(
        *(
            F.expr(f"sum({left} * {right})")
            for left in _DELTA_EXPRS
            for right in _DELTA_EXPRS
        )
    )
    iterates = None
    with kept_by_key(links, "source") as cached_links:
        while True:
            iterates, gram_entries = materialize_with_metric(
                _run_power_iterations(cached_links, scores),
                gram_expr,
                replacing=iterates,
            )
            candidate_weights = _extrapolation_weights(gram_entries)
            candidate_stats = iterates.agg(
                *map(_convergence_stats, candidate_weights)
            ).first()
            stats, weights = min(
                zip(candidate_stats, candidate_weights),
                key=lambda candidate: candidate[0].all_moves,
            )
            scores = iterates.select(
                F.col("source").alias("node"),
                _weighted_sum(weights, _ITERATE_COLUMNS[1:]).alias("score"),
            )
            if stats.greatest_move <= relative_error / (2 + relative_error):
                return scores.withColumn("score", F.col("score") / stats.total)
