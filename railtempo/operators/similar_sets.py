"""An exact Jaccard self-join with prefix, length and position filters (Xiao et al., 2008)."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtempo.functions.aggregates import set_fingerprint
from railtempo.operators.joins import lookup_join, salted_join
from railtempo.operators.ordered import (
    with_running_aggregates,
    has_large_group,
    running_sum,
)
from railtempo.storage.scratch import materialize


def _meets_threshold(value: Column, threshold: Fraction, total: Column) -> Column:
    return value * threshold.denominator >= total * threshold.numerator


def _side(df: DataFrame, suffix: str, *join_keys: str) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"{name}_{suffix}" for name in df.columns if name not in join_keys}
    )


def _candidate_pairs(ranked_items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs, smaller set first, where both sets have enough items left from their rarest common item onwards."""
    min_overlap_ratio = threshold / (1 + threshold)
    index_prefixes = ranked_items.filter(
        _meets_threshold(F.col("left"), 2 * min_overlap_ratio, F.col("size"))
    )
    probe_prefixes = ranked_items.filter(
        _meets_threshold(F.col("left"), threshold, F.col("size"))
    )
    return (
        salted_join(
            _side(index_prefixes, "a", "item"),
            _side(probe_prefixes, "b", "item"),
            ["item"],
            "set_a",
        )
        .filter(
            F.struct("size_a", "set_a")
            < F.struct(F.col("size_b").alias("size_a"), F.col("set_b").alias("set_a"))
        )
        .filter(
            _meets_threshold(
                F.least("left_a", "left_b"),
                min_overlap_ratio,
                F.col("size_a") + F.col("size_b"),
            )
        )
        .select("set_a", "size_a", "set_b", "size_b")
        .distinct()
    )


def _similar_distinct_sets(
    members: DataFrame, threshold: Fraction, split: bool
) -> DataFrame:
    # Rank items by ascending frequency so that very common items don't drive candidate generation.
    frequencies = members.groupBy("item").agg(F.count("*").alias("frequency"))
    aggregates = {"rarer": running_sum(F.lit(1))}
    ranked_items = with_running_aggregates(
        lookup_join(members, frequencies, "item"),
        ["set"],
        ["frequency", "item"],
        aggregates,
        split,
    )
    ranked_items = materialize(
        ranked_items.select(
            "set", "size", "item", (F.col("size") - F.col("rarer")).alias("left")
        )
    )

    items = ranked_items.select("set", "item")
    candidate_items = lookup_join(
        _candidate_pairs(ranked_items, threshold), _side(items, "a", "item"), "set_a"
    )
    union_size = F.col("size_a") + F.col("size_b") - F.col("shared")
    return (
        lookup_join(
            candidate_items, _side(items, "b", "item"), ["set_b", "item"], "left_semi"
        )
        .groupBy("set_a", "size_a", "set_b", "size_b")
        .agg(F.count("*").alias("shared"))
        .filter(_meets_threshold(F.col("shared"), threshold, union_size))
        .select(
            "set_a",
            "set_b",
            "shared",
            (F.col("shared") / union_size).alias("similarity"),
        )
    )


def find_similar_sets(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs `set_a` < `set_b` whose Jaccard `similarity` meets the threshold, with their `shared` count.

    `members` has a `set` and an `item` column. Identical sets are deduplicated to their lowest id before
    comparison and expanded again in the result.
    """
    members = materialize(members.select("set", "item").distinct())
    digests = members.groupBy("set").agg(set_fingerprint("item").alias("digest"))
    canonical_ids = digests.groupBy("digest").agg(F.min("set").alias("first"))
    all_sets = materialize(
        lookup_join(digests, canonical_ids, "digest").select(
            "set", "first", "digest.size"
        )
    )
    canonical_sets = all_sets.filter(F.col("set") == F.col("first")).select(
        "set", "size"
    )

    split = has_large_group(members, ["set"])
    distinct_pairs = _similar_distinct_sets(
        lookup_join(members, canonical_sets, "set"), threshold, split
    )
    identical_pairs = (
        all_sets.filter(F.col("set") != F.col("first"))
        .select("first", "first", "size", F.lit(1.0))
        .distinct()
    )
    pairs = distinct_pairs.union(identical_pairs).withColumnsRenamed(
        {"set_a": "first_a", "set_b": "first_b"}
    )

    id_mapping = all_sets.drop("size")
    left_expanded_pairs = materialize(
        lookup_join(_side(id_mapping, "a"), pairs, "first_a")
    )
    return (
        salted_join(left_expanded_pairs, _side(id_mapping, "b"), ["first_b"], "set_a")
        .filter(
            (F.col("first_a") != F.col("first_b")) | (F.col("set_a") < F.col("set_b"))
        )
        .withColumns(
            {"set_a": F.least("set_a", "set_b"), "set_b": F.greatest("set_a", "set_b")}
        )
        .select("set_a", "set_b", "shared", "similarity")
    )
