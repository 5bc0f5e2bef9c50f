"""Tests that shards are balanced and that label propagation co-locates linked documents."""

import random
import zlib
from collections import Counter

from pyspark.sql import functions as F

from railtempo.llm.queries import NUM_SHARDS, document_shards
from railtempo.llm.sharding import (
    assign_shards,
    build_group_edges,
    with_slots,
    write_shards,
)
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support.compare import assert_rows_equal
from tests.support.plain import group_by


def get_shard_sizes(rows):
    return [
        sum(row.size for row in shard)
        for shard in group_by(rows, lambda row: row.shard).values()
    ]


def assert_contiguous_slots(rows):
    for shard in group_by(rows, lambda row: row.shard).values():
        assert sorted(row.slot for row in shard) == list(range(len(shard)))


def test_sample_shards_are_balanced_and_duplicates_are_colocated(spark, sample_dir):
    result = document_shards(spark, sample_dir).collect()
    sample_rows = read_sample_rows(sample_dir)
    bytes_by_id = {row["doc_id"]: row["text"].encode() for row in sample_rows}
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in bytes_by_id.items()
    ]
    assert_rows_equal(
        [
            (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard)
            for row in result
        ],
        expected,
    )
    assert_contiguous_slots(result)
    sizes = get_shard_sizes(result)
    max_doc_size = max(row.size for row in result)
    assert len(sizes) == NUM_SHARDS and all(
        abs(size - sum(sizes) / NUM_SHARDS) <= max_doc_size for size in sizes
    )
    assert (
        len({(bytes_by_id[row.doc_id], row.shard) for row in result})
        == len(set(bytes_by_id.values()))
        < len(bytes_by_id)
    )


def test_label_propagation_finds_communities_when_shards_are_near_capacity(spark):
    rng = random.Random(1)
    edges = [
        (a, b)
        for a in range(240)
        for b in range(a)
        if rng.random() < (0.5 if a // 10 == b // 10 else 0.001)
    ]
    docs_df = documents(spark, [(n, "same size") for n in range(240)])
    edges_df = spark.createDataFrame(edges, "a long, b long")

    def count_cut_edges(passes):
        shard_by_doc = dict(
            assign_shards(docs_df, edges_df, 4, slack=0.05, passes=passes)
            .select("doc_id", "shard")
            .collect()
        )
        assert max(Counter(shard_by_doc.values()).values()) <= 63
        return sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges)

    assert count_cut_edges(5) < count_cut_edges(0) / 2


def test_assigns_edge_case_rows_and_splits_oversized_group(spark, tmp_path):
    rows = [*((n, prose("copy", 900)) for n in range(120)), *make_edge_case_rows()]
    docs_df = with_clashing_columns(documents(spark, rows))
    noisy_edges_df = spark.createDataFrame(
        [(1, 1), (1, 5555), (None, 2), (1, 0)], "a long, b long"
    )
    sharded_df = with_slots(
        assign_shards(
            docs_df,
            build_group_edges(docs_df, F.md5("text")).union(noisy_edges_df),
            3,
            passes=3,
        )
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    result = spark.read.parquet(str(tmp_path / "shards")).collect()

    assert_rows_equal([(row.doc_id, row.text) for row in result], rows)
    assert_contiguous_slots(result)
    assert_passed_through(result, "size", "shard", "slot")
    assert len({(row.doc_id, row.shard) for row in result}) == len(dict(rows))
    duplicates = [row for row in result if row.doc_id in range(120)]
    assert (
        sum(get_shard_sizes(duplicates)) / 3
        < max(get_shard_sizes(duplicates))
        <= 1.01 * sum(get_shard_sizes(result)) / 3
    )


def test_empty_input_returns_no_shard_assignments(spark):
    docs_df = documents(spark, [])
    assert with_slots(
        assign_shards(docs_df, build_group_edges(docs_df, F.col("text")), 2)
    ).isEmpty()
