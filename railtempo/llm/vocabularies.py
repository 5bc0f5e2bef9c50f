"""Shared tokenization utilities for broadcasting vocabularies and caching segment encodings."""

import os
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from railtempo.llm.batches import to_binary_array, to_list_array, to_byte_buffer, pieces

Built = TypeVar("Built")

MAX_VOCABULARY_BYTES = 256 << 20
_MAX_REMEMBERED_BYTES = 64 << 20
_CHUNK_BYTES = 4 << 20
# The second-to-last UTF-8 byte of each non-ASCII whitespace character and of U+2581, the SentencePiece space marker.
_UNICODE_SPACE_MARKER_BYTES = (0x80, 0x81, 0x96, 0x9A, 0xC2)


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def cache_per_worker(
    spark: SparkSession, path: str, build: Callable[[bytes], Built]
) -> Callable[[], Built]:
    """Broadcast a local file and return a getter that calls `build` on its bytes once per Python worker."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary")
    broadcast = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})

    def get_or_build() -> Built:
        state = broadcast.value
        if "built" not in state:
            state["built"] = build(state["file"])
        return state["built"]

    return get_or_build


def split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at boundaries that no token spans. Return the segments and each text's offsets into them.

    Splits occur before a space or line feed that follows a visible character, and before a comma or full stop that
    follows a lowercase ASCII letter.
    """
    data, text_offsets = to_byte_buffer(texts)
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_space_boundary = (prev_bytes > 0x20) & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    multibyte_indices = np.flatnonzero(is_space_boundary & (prev_bytes >= 0x80))
    is_space_boundary[
        multibyte_indices[
            np.isin(data[multibyte_indices - 1], _UNICODE_SPACE_MARKER_BYTES)
        ]
    ] = False
    is_punctuation_boundary = (prev_bytes - np.uint8(ord("a")) < 26) & (
        (next_bytes == ord(",")) | (next_bytes == ord("."))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space_boundary | is_punctuation_boundary
    is_boundary[text_offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, segment_offsets), np.searchsorted(
        segment_offsets, text_offsets
    )


class SegmentEncoder:
    """Encodes texts segment by segment, keeping each segment's token IDs in a size-limited cache."""

    def __init__(self, encode_segments: Callable[[list[str]], pa.ListArray]):
        self._encode_segments = encode_segments
        self._known = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return pa.concat_arrays(
            [
                self._encode_piece(texts[row_slice])
                for row_slice in pieces(texts, _CHUNK_BYTES)
            ]
        )

    def _encode_piece(self, texts: pa.Array) -> pa.ListArray:
        segments, text_offsets = split_segments(texts)
        dict_encoded = segments.dictionary_encode()
        cache_indices = self._remember(dict_encoded.dictionary)
        ids = self._ids.take(cache_indices).take(dict_encoded.indices)
        return to_list_array(ids.values, ids.offsets.to_numpy()[text_offsets])

    def _remember(self, distinct_segments: pa.Array) -> np.ndarray:
        if self._known.nbytes + self._ids.nbytes > _MAX_REMEMBERED_BYTES:
            # Frequent segments tend to be cached early, so evict the newer half.
            self._known, self._ids = (
                self._known[: len(self._known) // 2],
                self._ids[: len(self._ids) // 2],
            )
        match_indices = (
            pc.index_in(self._known, distinct_segments).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_segments), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        uncached = distinct_segments.filter(cache_indices < 0)
        if len(uncached):
            cache_indices[cache_indices < 0] = len(self._known) + np.arange(
                len(uncached)
            )
            self._ids = pa.concat_arrays(
                [
                    self._ids,
                    self._encode_segments(uncached.cast(pa.large_string()).to_pylist()),
                ]
            )
            self._known = pa.concat_arrays([self._known, uncached])
            # The arrays keep growing, so their freed blocks are too small for the allocator to reuse.
            pa.default_memory_pool().release_unused()
        return cache_indices
