"""Substring deduplication using Rabin-Karp hashes of sliding word windows.

Each window gets two independent hashes: one selects its partition, and the other, a 64-bit hash, is counted within
that partition. The false positive probability per window is therefore the partition's window count divided by
2**64, about 1e-13 regardless of corpus size.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtempo.llm.batches import to_list_array, pieces
from railtempo.llm.tables import (
    pack_row,
    document_key,
    materialize_for_join,
    unpack_row,
)
from railtempo.llm.words import WHITESPACE_CHARACTERS, WORD_PATTERN, WordIndex, let
from railtempo.operators.arrays import concat_ranges
from railtempo.operators.joins import lookup_join, get_shuffle_partitions

_DOCUMENT_KEYS = ["key", "version"]
_PACKED_WINDOWS_SCHEMA = "bucket int, hash array<long>, key array<long>, version array<int>, start array<int>, repeats array<int>"
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
# Each task caches the hashes of up to 2**20 known duplicate windows (8 MB).
_SLOT_BITS = 20


def _pack_window_batch(
    documents: pa.RecordBatch,
    window_words: int,
    num_buckets: int,
    duplicate_cache: np.ndarray,
) -> pa.RecordBatch:
    """Hash the windows in a batch of documents and pack them into one row of arrays per bucket.

    A window that repeats within the batch is emitted only once, so a very common passage doesn't skew its bucket.
    Its occurrences are run-length encoded instead. Run entries need no counting, because `repeats` gives the number
    of consecutive known duplicates from `start`, and their hashes are salted to spread them across buckets.

    The window is then stored in `duplicate_cache`, in the slot selected by its partition hash, so the task's later
    batches emit only its runs. An evicted window is simply emitted again.
    """
    words = WordIndex(documents["text"])
    window_counts = np.maximum(words.counts - window_words + 1, 0)
    hashes, partition_hashes = words.window_hashes(window_counts, window_words, lanes=2)
    doc_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    starts = concat_ranges(np.zeros_like(window_counts), window_counts)
    keys = documents["key"].to_numpy()
    versions = documents["version"].to_numpy()

    hash_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
    cache_slots = (partition_hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int32)
    is_cached = duplicate_cache[cache_slots] == hashes
    is_duplicate = is_cached | (np.bincount(hash_ids)[hash_ids] > 1)
    duplicate_cache[cache_slots[is_duplicate]] = hashes[is_duplicate]
    first_indices = np.flatnonzero(
        (np.diff(np.maximum.accumulate(hash_ids), prepend=-1) > 0) & ~is_cached
    )
    continues_run = is_duplicate & np.roll(is_duplicate, 1) & (starts > 0)
    run_starts = np.flatnonzero(is_duplicate & ~continues_run)
    run_ends = np.flatnonzero(is_duplicate & ~np.roll(continues_run, -1))
    salted_hashes = (
        (keys[doc_indices[run_starts]].view(np.uint64) ^ hashes[run_starts])
        + starts[run_starts].view(np.uint64)
    ) * _HASH_MULTIPLIER

    output_indices = np.append(first_indices, run_starts)
    bucket_ids = (
        (np.append(partition_hashes[first_indices], salted_hashes) >> np.uint64(32))
        % np.uint64(num_buckets)
    ).astype(np.int32)
    sort_order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
    )
    bucket_ids = bucket_ids[sort_order]
    output_indices = output_indices[sort_order]
    offsets = np.append(
        np.flatnonzero(np.diff(bucket_ids, prepend=-1)), len(bucket_ids)
    )
    flat_columns = {
        "hash": np.append(hashes[first_indices], salted_hashes)[sort_order].view(
            np.int64
        ),
        "key": keys[doc_indices[output_indices]],
        "version": versions[doc_indices[output_indices]],
        "start": starts[output_indices].astype(np.int32),
        "repeats": np.append(np.zeros_like(first_indices), run_ends - run_starts + 1)[
            sort_order
        ].astype(np.int32),
    }
    list_columns = {
        name: to_list_array(values, offsets) for name, values in flat_columns.items()
    }
    return pa.record_batch({"bucket": bucket_ids[offsets[:-1]], **list_columns})


def _build_packed_windows(
    documents: DataFrame, window_words: int, num_buckets: int
) -> DataFrame:
    """Apply `_pack_window_batch` to all documents.

    A task's output for a document depends on the preceding documents, and after an executor loss different buckets
    may read output from different task attempts. Each partition is therefore sorted to make retries deterministic.
    """

    def hash_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        duplicate_cache = np.zeros(1 << _SLOT_BITS, np.uint64)
        for batch in batches:
            for row_slice in pieces(batch["text"]):
                yield _pack_window_batch(
                    batch[row_slice], window_words, num_buckets, duplicate_cache
                )
                pa.default_memory_pool().release_unused()

    texts = documents.withColumns(document_key()).select(*_DOCUMENT_KEYS, "text")
    return texts.sortWithinPartitions(*_DOCUMENT_KEYS).mapInArrow(
        hash_windows, _PACKED_WINDOWS_SCHEMA
    )


def _find_repeated_windows(documents: DataFrame, window_words: int) -> DataFrame:
    """Return the word range [`start`, `end`) of each duplicate window or run of duplicate windows."""
    num_buckets = get_shuffle_partitions(documents.sparkSession)
    packed_df = _build_packed_windows(documents, window_words, num_buckets)
    entries = packed_df.repartitionById(num_buckets, "bucket").select(
        "bucket", F.inline(F.arrays_zip(*packed_df.columns[1:]))
    )
    counted_df = entries.withColumn(
        "places", F.count("*").over(Window.partitionBy("hash", "bucket"))
    )
    return counted_df.filter((F.col("places") > 1) | (F.col("repeats") > 0)).select(
        *_DOCUMENT_KEYS,
        "start",
        (F.col("start") + F.greatest("repeats", F.lit(1)) + (window_words - 1)).alias(
            "end"
        ),
    )


def _merge_overlapping_windows(windows: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent windows. Its window count is bounded by its word count."""
    doc_window_spec = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_starts_df = windows.withColumn(
        "opening",
        F.when(F.col("start") > F.coalesce(prev_max_end, F.lit(-1)), F.col("start")),
    )
    spans = span_starts_df.select(
        *_DOCUMENT_KEYS, F.max("opening").over(doc_window_spec).alias("start"), "end"
    )
    spans = spans.groupBy(*_DOCUMENT_KEYS, "start").agg(F.max("end").alias("end"))
    return spans.groupBy(*_DOCUMENT_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed_spans"),
        F.sum(F.col("end") - F.col("start")).alias("n_removed"),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove each span and its trailing whitespace, plus its leading whitespace if the span ends the text."""

    def build_span_mask(span: Column, i: Column) -> Column:
        gap = span["start"] - F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))
        return F.concat(
            F.array_repeat(F.lit(False), gap),
            F.array_repeat(F.lit(True), span["end"] - span["start"]),
        )

    def join_remaining_words(words: Column) -> Column:
        removal_mask = F.flatten(F.transform(spans, build_span_mask))
        remaining_words = F.zip_with(
            words,
            removal_mask,
            lambda word, is_removed: F.when(is_removed, None).otherwise(word),
        )
        joined = F.concat_ws(
            "",
            F.regexp_extract(text, f"[{WHITESPACE_CHARACTERS}]*", 0),
            remaining_words,
        )
        has_trailing_span = F.element_at(spans, -1)["end"] >= F.size(words)
        return F.when(
            has_trailing_span, F.rtrim(joined, F.lit(WHITESPACE_CHARACTERS))
        ).otherwise(joined)

    return let(
        F.regexp_extract_all(
            text, F.lit(f"{WORD_PATTERN}[{WHITESPACE_CHARACTERS}]*"), 0
        ),
        join_remaining_words,
    )


def remove_repeated_passages(documents: DataFrame, window_words: int = 35) -> DataFrame:
    """Remove from `text` every word in a window that occurs more than once, within or across documents.

    All occurrences are removed, and duplicates are detected on the original input. The remaining text keeps its
    whitespace. Adds `removed_spans`, the maximal zero-based [`start`, `end`) ranges of removed words, and `n_removed`.

    All rows are returned. Text that is null or shorter than a window is unchanged. Each row is a separate document
    regardless of `doc_id`, so all windows of a duplicate row count as repeated. Other columns pass through, but
    existing columns with the same names as the added ones are overwritten. In modified text, invalid UTF-8 bytes
    are replaced with U+FFFD.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    spans = materialize_for_join(
        _merge_overlapping_windows(
            _find_repeated_windows(documents.select("doc_id", "text"), window_words)
        )
    )
    has_removals = F.col("n_removed").isNotNull()
    text = F.col("row.text")
    result_df = lookup_join(
        pack_row(documents, **document_key()), spans, _DOCUMENT_KEYS, "left"
    ).select(
        "row",
        F.when(has_removals, _remove_spans(text, F.col("removed_spans")))
        .otherwise(text)
        .alias("text"),
        F.coalesce("removed_spans", F.array()).alias("removed_spans"),
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
    )
    return unpack_row(result_df, "text", "removed_spans", "n_removed")
