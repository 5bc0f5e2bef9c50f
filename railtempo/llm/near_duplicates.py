"""Near-duplicate detection using MinHash LSH candidates, odd sketch filtering and exact Jaccard verification.

The algorithm avoids materializing all pairs within a bucket, without capping bucket size:

1. Documents with identical shingle sets are deduplicated into one node.
2. Each node in a shared bucket is compared with one anchor, the best-connected node across its buckets. Matching
   nodes are marked `settled`. This costs one comparison per node, regardless of the number of near-duplicates.
3. Each anchor's matched nodes form one group (`family`), and its unmatched nodes form another. Groups that share a
   bucket are compared in tiles, and each unmatched group is also compared with itself. This step shuffles sketches
   but no text.
4. Text is joined in only for nodes whose sketch has a candidate match in the tile. Each tile verifies only as many
   edges as it needs to establish its connected components.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtempo.llm.batches import (
    list_array_to_matrix,
    lengths_to_offsets,
    pieces,
    matrix_to_list_array,
)
from railtempo.llm.odd_sketches import (
    ShingleSets,
    SimilarityConfig,
    compute_band_keys,
    estimate_jaccard,
    compute_odd_sketches,
)
from railtempo.llm.tables import (
    pack_row,
    document_key,
    materialize_for_join,
    materialize_and_free_shuffles,
    unpack_row,
)
from railtempo.llm.tiles import (
    group_by_tile,
    assign_tiles,
    assign_component_ids,
    union_roots,
)
from railtempo.operators.arrays import concat_ranges
from railtempo.operators.joins import lookup_join, salted_join

TILE_ROWS = 512
_TILE_BYTES = 4 << 20
# Small enough to keep the shingles in the CPU cache across all permutations.
_CHUNK_BYTES = 512 << 10
_DOCUMENT_KEYS = ["key", "version"]
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_SIGNATURE_SCHEMA = (
    "doc_id long, key long, version int, n_bytes int, n_shingles long, digest_high long, digest_low long, "
    "buckets array<long>, sketch array<long>"
)


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def process_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = ShingleSets(chunk["text"], config.shingle_words)
        minhashes = shingle_sets.samples()
        columns = {name: chunk[name] for name in ("doc_id", *_DOCUMENT_KEYS, "n_bytes")}
        columns |= {
            "n_shingles": shingle_sets.sizes,
            **dict(zip(_DIGEST_COLUMNS, shingle_sets.digests().T)),
        }
        columns["buckets"] = matrix_to_list_array(
            compute_band_keys(minhashes, *config.banding())
        )
        columns["sketch"] = matrix_to_list_array(compute_odd_sketches(minhashes))
        return pa.record_batch(columns)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            process_chunk(batch[rows])
            for batch in batches
            for rows in pieces(batch["text"], _CHUNK_BYTES)
        )

    return texts.withColumn("n_bytes", F.octet_length("text")).mapInArrow(
        process_batches, _SIGNATURE_SCHEMA
    )


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return one `node` per distinct non-empty shingle set, represented by its shortest document."""
    representative = F.min(
        F.struct("n_bytes", *_DOCUMENT_KEYS, "buckets", "sketch")
    ).alias("example")
    distinct_sets = (
        signatures.filter("n_shingles > 0")
        .groupBy(*_DIGEST_COLUMNS)
        .agg(F.min("doc_id").alias("least_id"), representative)
    )
    return distinct_sets.select(
        F.monotonically_increasing_id().alias("node"),
        *_DIGEST_COLUMNS,
        "least_id",
        "example.*"
    )


def _assign_anchors(nodes: DataFrame) -> DataFrame:
    """Return each node that shares at least one bucket, with its shared `buckets` and its `anchor`."""
    bucket = F.explode("buckets").alias("bucket")
    members = nodes.select("node", bucket)
    collisions = lookup_join(
        members, members.groupBy("bucket").count().filter("count > 1"), "bucket"
    )
    connectivity = materialize_and_free_shuffles(
        collisions.groupBy("node").agg(
            F.sum("count").alias("reach"), F.collect_list("bucket").alias("buckets")
        )
    )
    members = connectivity.select("node", "reach", bucket)
    leaders = members.groupBy("bucket").agg(
        F.max(F.struct("reach", "node")).alias("leader")
    )
    leaders_by_node = lookup_join(members, leaders, "bucket").groupBy("node")
    return leaders_by_node.agg(
        F.max("leader")["node"].alias("anchor"),
        F.collect_list("bucket").alias("buckets"),
    )


def _verify_anchor_links(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each candidate a `family` and a `root`: its anchor if the two match, otherwise the node itself."""

    @F.arrow_udf("boolean")
    def is_near_duplicate(
        sketches: pa.Array,
        anchor_sketches: pa.Array,
        texts: pa.Array,
        anchor_texts: pa.Array,
    ) -> pa.Array:
        is_match = (
            estimate_jaccard(
                list_array_to_matrix(sketches), list_array_to_matrix(anchor_sketches)
            )
            >= config.least_estimate()
        )
        for rows in pieces(texts):
            candidate_rows = rows.start + np.flatnonzero(is_match[rows])
            node_sets, anchor_sets = (
                ShingleSets(side.take(candidate_rows), config.shingle_words)
                for side in (texts, anchor_texts)
            )
            intersection_sizes = [
                len(np.intersect1d(node_sets[i], anchor_sets[i], assume_unique=True))
                for i in range(len(candidate_rows))
            ]
            is_match[candidate_rows] = config.reached(
                np.array(intersection_sizes, np.int64),
                node_sets.sizes + anchor_sets.sizes,
            )
        return pa.array(is_match)

    anchors = candidates.select("node", "sketch", "text").toDF(
        "anchor", "anchor_sketch", "anchor_text"
    )
    anchor_pairs = lookup_join(candidates.filter("node != anchor"), anchors, "anchor")
    output_columns = ["node", "anchor", "n_bytes", "buckets", "sketch"]
    compared = anchor_pairs.select(
        *output_columns,
        is_near_duplicate("sketch", "anchor_sketch", "text", "anchor_text").alias(
            "settled"
        )
    )
    return compared.union(
        candidates.filter("node = anchor").select(*output_columns, F.lit(True))
    ).withColumns(
        {
            "family": 2 * F.col("anchor") + F.col("settled").cast("int"),
            "root": F.when(F.col("settled"), F.col("anchor")).otherwise(F.col("node")),
        }
    )


def _build_comparison_groups(members: DataFrame) -> DataFrame:
    """Group each `host` family's nodes with those of smaller families that share a bucket (flagged `is_guest`)."""
    family_sizes = materialize_and_free_shuffles(
        members.groupBy("family", "settled").count()
    )
    family_buckets = members.select(
        "family", F.explode("buckets").alias("bucket")
    ).distinct()
    family_buckets = materialize_and_free_shuffles(
        lookup_join(family_buckets, family_sizes, "family").select(
            "bucket", F.struct("count", "family").alias("guest")
        )
    )
    cross_pairs = salted_join(
        family_buckets, family_buckets.toDF("bucket", "host"), ["bucket"], "guest"
    ).filter("guest < host")
    self_pairs = family_sizes.filter("count > 1 AND NOT settled").select(
        "family", "family"
    )
    family_pairs = cross_pairs.select(
        "guest.family", F.col("host.family").alias("host")
    ).union(self_pairs)
    pair_sides = F.array(
        F.struct("family", F.lit(True).alias("is_guest")),
        F.struct(F.col("host").alias("family"), F.lit(False).alias("is_guest")),
    )
    assignments = family_pairs.select("host", F.inline(pair_sides)).distinct()
    return lookup_join(
        members.select("family", "node", "root", "n_bytes", "sketch"),
        assignments,
        "family",
    ).drop("family")


def _find_candidate_pairs(
    tile: pa.Table, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return left (`is_guest`) and right row indices, and a mask of unconnected pairs that pass the sketch filter."""
    is_left = tile["is_guest"].to_numpy()
    roots = tile["root"].to_numpy()
    sketches = list_array_to_matrix(tile["sketch"])
    left_rows = np.flatnonzero(is_left)
    right_rows = np.flatnonzero(~is_left)
    candidate_mask = (
        estimate_jaccard(sketches[left_rows, None], sketches[None, right_rows])
        >= config.least_estimate()
    )
    return (
        left_rows,
        right_rows,
        candidate_mask & (roots[left_rows, None] != roots[right_rows]),
    )


def _find_cross_cluster_edges(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig, tile_rows: int
) -> DataFrame:
    def filter_candidates(tile: pa.Table) -> pa.Table:
        left_rows, right_rows, candidate_mask = _find_candidate_pairs(tile, config)
        return tile.take(
            np.append(
                left_rows[candidate_mask.any(axis=1)],
                right_rows[candidate_mask.any(axis=0)],
            )
        )

    def verify_candidates(tile: pa.Table) -> pa.Table:
        left_rows, right_rows, candidate_mask = _find_candidate_pairs(tile, config)
        shingle_sets = ShingleSets(tile["text"].combine_chunks(), config.shingle_words)
        shingle_ids = (
            pa.array(shingle_sets.hashes).dictionary_encode().indices.to_numpy()
        )
        last_row_by_shingle = np.full(len(shingle_ids), -1, np.int32)
        initial_roots = tile["root"].to_numpy()
        roots = initial_roots.copy()
        for left_row, row_mask in zip(left_rows, candidate_mask):
            candidate_rows = right_rows[
                row_mask & (roots[right_rows] != roots[left_row])
            ]
            if not len(candidate_rows):
                continue
            last_row_by_shingle[
                shingle_ids[
                    shingle_sets.bounds[left_row] : shingle_sets.bounds[left_row + 1]
                ]
            ] = left_row
            sizes = shingle_sets.sizes[candidate_rows]
            is_shared = (
                last_row_by_shingle[
                    shingle_ids[
                        concat_ranges(shingle_sets.bounds[candidate_rows], sizes)
                    ]
                ]
                == left_row
            )
            intersection_sizes = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
            )
            union_roots(
                roots,
                np.append(
                    candidate_rows[
                        config.reached(
                            intersection_sizes, sizes + shingle_sets.sizes[left_row]
                        )
                    ],
                    left_row,
                ),
            )
        return pa.table(
            {
                "a": initial_roots[roots != initial_roots],
                "b": roots[roots != initial_roots],
            }
        )

    row_weight = F.greatest(F.lit(1 / tile_rows), F.col("n_bytes") / _TILE_BYTES)
    tiles = assign_tiles(
        materialize_and_free_shuffles(_build_comparison_groups(members)),
        ["host"],
        row_weight,
    ).drop("n_bytes")
    candidates = group_by_tile(tiles, ["host"]).applyInArrow(
        filter_candidates, tiles.schema
    )
    return group_by_tile(lookup_join(candidates, texts, "node"), ["host"]).applyInArrow(
        verify_candidates, "a long, b long"
    )


def _assign_components(
    documents: DataFrame, config: SimilarityConfig, tile_rows: int
) -> DataFrame:
    texts = documents.select(F.col("doc_id").cast("long"), "text").withColumns(
        document_key()
    )
    signatures = materialize_and_free_shuffles(_compute_signatures(texts, config))
    nodes = materialize_and_free_shuffles(_deduplicate_shingle_sets(signatures))
    candidate_nodes = _assign_anchors(nodes).join(
        nodes.select("node", "n_bytes", "sketch", *_DOCUMENT_KEYS), "node"
    )
    candidates = materialize_and_free_shuffles(
        lookup_join(texts.drop("doc_id"), candidate_nodes, _DOCUMENT_KEYS)
        .drop(*_DOCUMENT_KEYS)
        .dropDuplicates(["node"])
    )
    members = materialize_and_free_shuffles(_verify_anchor_links(candidates, config))
    edges = _find_cross_cluster_edges(
        members, candidates.select("node", "text"), config, tile_rows
    )
    edges = edges.union(members.filter("node != root").select("node", "root"))
    components = assign_component_ids(
        nodes.select("node", "least_id", *_DIGEST_COLUMNS), edges
    )
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        F.col("doc_id")
    )
    return lookup_join(signatures, components, _DIGEST_COLUMNS, "left").withColumn(
        "component_id", component_id
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the minimum id in the row's connected component, and `kept` is true if `doc_id` equals it.
    Texts that are null or have no words never match. Each row is treated as a document regardless of its id, so
    duplicate rows get identical results. A null id is the minimum only if every id in the component is null. Other
    columns are ignored.
    """
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return _assign_components(documents, config, tile_rows).select(
        "doc_id", "n_shingles", "component_id", is_representative
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unchanged row, with the minimum `doc_id`, per group from `find_near_duplicate_groups`."""
    min_id_rows = _assign_components(documents, config, TILE_ROWS).filter(
        "doc_id <=> component_id"
    )
    key = F.struct(*_DOCUMENT_KEYS)
    representatives = min_id_rows.groupBy(
        "component", F.when(F.col("component").isNull(), key)
    ).agg(F.min(key).alias("chosen"))
    row_number = F.row_number().over(
        Window.partitionBy(*_DOCUMENT_KEYS).orderBy(*_DOCUMENT_KEYS)
    )
    deduplicated = (
        pack_row(documents, **document_key())
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    return unpack_row(
        deduplicated.join(
            materialize_for_join(representatives.select("chosen.*")),
            _DOCUMENT_KEYS,
            "left_semi",
        )
    )
