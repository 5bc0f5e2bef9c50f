"""Root lookup in a forest of parent pointers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtempo.operators.joins import lookup_join
from railtempo.storage.scratch import keeping_only_result, materialize_with_metric


@keeping_only_result
def find_roots(parents: DataFrame) -> DataFrame:
    """Return the `root` and `depth` of each `node`, given its `parent` (null for roots). The input must be acyclic.

    Pointer jumping doubles the distance covered on each iteration, so a million-edge chain takes about 20 iterations.
    """
    is_root = F.col("parent").isNull()
    unresolved_metric = F.count_if(~F.col("settled"))
    pointers, unresolved_count = materialize_with_metric(
        parents.select(
            "node",
            F.coalesce("parent", "node").alias("root"),
            (~is_root).cast("bigint").alias("depth"),
            is_root.alias("settled"),
        ),
        unresolved_metric,
    )
    resolved = pointers.filter("settled")
    while unresolved_count:
        unresolved = pointers.filter(~F.col("settled"))
        ancestors = unresolved.unionByName(resolved).toDF(
            "root", "their_root", "their_depth", "their_settled"
        )
        pointers, unresolved_count = materialize_with_metric(
            lookup_join(unresolved, ancestors, "root").select(
                "node",
                F.col("their_root").alias("root"),
                (F.col("depth") + F.col("their_depth")).alias("depth"),
                F.col("their_settled").alias("settled"),
            ),
            unresolved_metric,
        )
        resolved = resolved.unionByName(pointers.filter("settled"))
    return resolved.drop("settled")
