"""Queries that run each operator with its production parameters on the full tables in a data directory.

Where an operator outputs text or token IDs, its query returns digests, which are small enough to store and compare.
"""

import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtempo.llm.embedding_duplicates import cluster_embeddings
from railtempo.llm.main_text import extract_main_text
from railtempo.llm.mixing import assign_cyclic_weights, plan_mix, text_quality
from railtempo.llm.near_duplicates import find_near_duplicate_groups
from railtempo.llm.odd_sketches import SimilarityConfig
from railtempo.llm.quality import (
    METRIC_COLUMNS,
    calibrate,
    apply_quality_rules,
    add_quality_metrics,
)
from railtempo.llm.sentence_pieces import encode_pieces
from railtempo.llm.sharding import (
    assign_shards,
    build_group_edges,
    text_bytes,
    with_slots,
)
from railtempo.llm.substrings import remove_repeated_passages
from railtempo.llm.tables import read_corpus_table, materialize_and_free_shuffles
from railtempo.llm.token_files import read_token_files, write_token_files
from railtempo.llm.vocabularies import get_tokenizer_path
from railtempo.llm.words import word_count, split_words
from railtempo.storage.scratch import new_scratch_path

NUM_SHARDS = 24
WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 2
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
MIN_COSINE = 0.98
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=3, threshold=0.85)
WINDOW_WORDS = 35
SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 24 size-balanced shards, co-locating identical texts where capacity allows."""
    sizes_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        text_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.md5("text").alias("digest"),
    )
    sizes_df = materialize_and_free_shuffles(sizes_df)
    sharded_df = assign_shards(
        sizes_df.drop("digest"),
        build_group_edges(sizes_df, F.col("digest")),
        NUM_SHARDS,
        F.col("size"),
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return with_slots(sharded_df).select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each one's offset, token count and token ID CRC-32."""

    def compute_checksums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            checksums = [
                zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in batch["ids"]
            ]
            yield batch.drop_columns("ids").append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    token_dir = new_scratch_path(spark)
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        token_dir,
        get_tokenizer_path(WORD_TOKENIZER),
        END_ID,
    )
    documents = read_token_files(spark, token_dir).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )
    return documents.mapInArrow(
        compute_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count and cluster, linking same-label vectors with cosine similarity >= 0.98."""
    clusters = cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), MIN_COSINE
    )
    return clusters.select("vec_id", "n_links", "component_id", "kept")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the cutoffs calibrated for its language."""
    metrics_df = materialize_and_free_shuffles(
        add_quality_metrics(read_corpus_table(spark, data_dir, "documents")).drop(
            "text", "source", "n_chars"
        )
    )
    calibration_df = calibrate(metrics_df, read_corpus_table(spark, data_dir, "labels"))
    return apply_quality_rules(metrics_df, calibration_df).select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept"
    )


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using Jaccard similarity >= 0.85 on three-word shingles."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated 35-word windows and compute the SHA-256 of the remaining words."""
    deduplicated_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), WINDOW_WORDS
    )
    return deduplicated_df.withColumn("words", split_words("text")).select(
        "doc_id",
        (F.size("words") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.concat_ws(" ", "words"), 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document with source weights 3, 1, 2, ..., a 150% budget and at most two epochs."""
    documents = read_corpus_table(spark, data_dir, "documents")
    metric_cols = word_count("text").alias("size"), text_quality("text").alias(
        "quality"
    )
    metrics_df = materialize_and_free_shuffles(
        documents.select("doc_id", "source", *metric_cols)
    )
    weights = assign_cyclic_weights(metrics_df, SOURCE_WEIGHTS)
    plan_df = plan_mix(
        metrics_df, weights, BUDGET_SHARE, MAX_EPOCHS, F.col("size"), F.col("quality")
    )
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and the SHA-256 digests of its token IDs and decoded text."""
    encoded_df = encode_pieces(
        read_corpus_table(spark, data_dir, "documents"),
        get_tokenizer_path(SENTENCEPIECE_MODEL),
        decode=True,
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )
