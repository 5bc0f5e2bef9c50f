"""Pipeline that turns raw documents into a tokenized training mixture.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes the full output
of the previous stage. All stages except the last return only the `documents` columns. Empty input produces empty
output, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtempo.llm.mixing import assign_cyclic_weights, mix_documents
from railtempo.llm.near_duplicates import drop_near_duplicates
from railtempo.llm.odd_sketches import SimilarityConfig
from railtempo.llm.quality import filter_by_quality
from railtempo.llm.queries import (
    BUDGET_SHARE,
    MAX_EPOCHS,
    SENTENCEPIECE_MODEL,
    SOURCE_WEIGHTS,
    WINDOW_WORDS,
)
from railtempo.llm.sentence_pieces import encode_pieces
from railtempo.llm.substrings import remove_repeated_passages
from railtempo.llm.tables import COLUMNS, freeing_shuffles, read_corpus_table
from railtempo.llm.vocabularies import get_tokenizer_path
from railtempo.storage.scratch import keeping_only_result, release

DOCUMENT_COLUMNS = COLUMNS["documents"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates pass or fail together."""
    return filter_by_quality(
        docs.select(*DOCUMENT_COLUMNS), read_corpus_table(spark, sf_dir, "labels")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster. Texts with no words never count as duplicates."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), SimilarityConfig(shingle_words=5, threshold=0.8)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated passages and drop documents that become empty. Unaffected documents pass through."""
    deduped = remove_repeated_passages(docs.select(*DOCUMENT_COLUMNS), WINDOW_WORDS)
    is_modified = F.col("n_removed") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    return (
        deduped.filter(~is_modified | (F.col("text") != ""))
        .withColumn("n_chars", n_chars)
        .select(*DOCUMENT_COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each document zero to two times. Null is treated as a regular source."""
    return mix_documents(
        docs.select(*DOCUMENT_COLUMNS),
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        BUDGET_SHARE,
        MAX_EPOCHS,
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return SentencePiece `ids` and a token count for every row, including duplicates. Null text has no tokens."""
    encoded = encode_pieces(
        docs.select(*DOCUMENT_COLUMNS), get_tokenizer_path(SENTENCEPIECE_MODEL)
    )
    return encoded.select(
        "doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`.

    Each stage's output is materialized as Parquet in the shared directory. Its intermediate tables and the previous
    stage's output are then released, so the directory only ever holds the data needed by one stage.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    with freeing_shuffles(spark):
        for _, stage in STAGES:
            stage_input, docs = docs, keeping_only_result(stage)(spark, docs, sf_dir)
            release(stage_input)
    return docs
