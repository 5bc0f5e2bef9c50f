"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source first contributes as many full epochs as fit within its target. To fill the remainder, each document is
assigned an exponentially distributed sampling key divided by its quality. Documents are then selected in key order
until their cumulative size reaches the remainder.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtempo.llm.quality import symbol_count
from railtempo.llm.tables import pack_row, materialize_and_free_shuffles, unpack_row
from railtempo.llm.words import word_count
from railtempo.operators.joins import lookup_join
from railtempo.operators.ordered import with_running_aggregates, running_sum


def text_quality(text: Column | str) -> Column:
    """Return a fallback weight for corpora without a quality score: 1 for plain prose, 0.5 at 1% symbol bytes."""
    return 1 / (
        1
        + 100
        * F.coalesce(F.try_divide(symbol_count(text), F.octet_length(text)), F.lit(0.0))
    )


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each distinct `source` a `weight` round-robin, ordering sources by code point with nulls last."""
    sources = documents.select(
        "source", F.col("source").isNull().alias("unnamed")
    ).distinct()
    ranked = with_running_aggregates(
        sources, [], ["unnamed", "source"], {"rank": running_sum(F.lit(1))}
    )
    return ranked.select(
        "source",
        F.lit(list(map(float, weights)))[F.col("rank") % len(weights)].alias("weight"),
    )


def _allocate_budget(
    source_sizes: DataFrame, weights: DataFrame, budget_fraction: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weighted water-filling, redistributing the excess from sources that reach capacity.

    Sources saturate in order of capacity per unit weight. Treating any prefix of that order as saturated gives a
    candidate water level (words per unit weight for the remaining sources). The maximum candidate is the true level.
    """
    weights = (
        weights.filter(F.col("weight").between(0, 1e300))
        .groupBy("source")
        .agg(F.max("weight").alias("weight"))
    )
    sources = lookup_join(
        source_sizes, weights, "source", "left", null_safe=True
    ).fillna(0, "weight")
    sources = materialize_and_free_shuffles(
        sources.withColumn("capacity", max_epochs * F.col("source_size"))
    )
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()

    active_sources = sources.filter(F.col("weight") > 0).withColumn(
        "full_at", F.col("capacity") / F.col("weight")
    )
    prefix_sums = {
        "given": running_sum(F.col("capacity")),
        "closed": running_sum(F.col("weight")),
    }
    candidate_levels = F.try_divide(
        budget_fraction * (total_size or 0) - F.col("given"),
        (total_weight or 0) - F.col("closed"),
    )
    water_level = (
        with_running_aggregates(active_sources, [], ["full_at", "source"], prefix_sums)
        .agg(F.max(candidate_levels))
        .first()[0]
        or 0.0
    )
    target = F.least(F.col("capacity"), water_level * F.col("weight")).cast("double")
    return sources.select("source", "source_size", target.alias("target")).withColumn(
        "epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget_fraction: float,
    max_epochs: int,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each document's `size`, its source's `source_size` and `target`, and its number of `copies` in the mix.

    The budget is `budget_fraction` times the total document size. It is split across sources by `weights` (source,
    weight), with each source capped at `max_epochs` times its size. Documents are never split, so a source deviates
    from its target by at most half a document. `size` defaults to the word count of `text`, and `quality` to its
    `text_quality`. Sampling keys depend only on the seed and a row's id, size and quality, so runs are deterministic.

    All rows are returned. Rows with the same sampling key, such as duplicates, are selected together. A null source
    is treated as a regular source. Sources with no valid weight or no words contribute nothing, and a source with
    multiple weights uses the maximum. A null size counts as 0, and rows with null or non-positive quality are sampled
    last. Added columns overwrite existing columns of the same name, and all others pass through.
    """
    size = F.greatest(word_count("text") if size is None else size, F.lit(0)).cast(
        "long"
    )
    quality = (text_quality("text") if quality is None else quality).cast("double")
    packed = pack_row(
        documents,
        doc_id=F.col("doc_id"),
        source=F.col("source"),
        size=size,
        quality=quality,
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 12) + 0.5
    ) / 2.0**52
    packed = packed.withColumn(
        "draw",
        -F.log(uniform) / F.greatest(F.nanvl("quality", F.lit(0.0)), F.lit(1e-300)),
    )

    sizes_by_key = materialize_and_free_shuffles(
        packed.groupBy("source", "draw").agg(F.sum("size").alias("size"))
    )
    source_sizes = sizes_by_key.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    targets = _allocate_budget(source_sizes, weights, budget_fraction, max_epochs)

    cumulative_sizes = with_running_aggregates(
        sizes_by_key,
        ["source"],
        ["draw"],
        {"before": running_sum(F.col("size"))},
        split=True,
    )
    remainder = F.col("target") - F.col("epochs") * F.col("source_size")
    sampled = lookup_join(cumulative_sizes, targets, "source", null_safe=True).filter(
        F.col("before") + F.col("size") / 2 < remainder
    )
    cutoffs = sampled.groupBy("source").agg(F.max("draw").alias("last_draw"))
    # Reduce the plan to one row per source so the documents themselves do not need to be sorted.
    source_plans = materialize_and_free_shuffles(
        lookup_join(targets, cutoffs, "source", "left", null_safe=True)
    )

    copies = F.col("epochs") + F.when(F.col("draw") <= F.col("last_draw"), 1).otherwise(
        0
    )
    planned = lookup_join(packed, source_plans, "source", null_safe=True).withColumn(
        "copies", copies
    )
    return unpack_row(planned, "size", "source_size", "target", "copies")


def mix_documents(
    documents: DataFrame,
    weights: DataFrame,
    budget_fraction: float,
    max_epochs: int,
    seed: int = 0,
) -> DataFrame:
    """Return each row unchanged, repeated by the number of `copies` that `plan_mix` assigns to it."""
    packed = pack_row(documents, doc_id=F.col("doc_id"), source=F.col("source"))
    plan = plan_mix(
        packed,
        weights,
        budget_fraction,
        max_epochs,
        word_count("row.text"),
        text_quality("row.text"),
        seed,
    )
    return unpack_row(
        plan.select(
            "row", F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
        )
    )
