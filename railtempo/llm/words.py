"""Spark expressions and executor-side hashing for words, defined as tokens delimited by ASCII whitespace."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from railtempo.llm.batches import to_binary_array, lengths_to_offsets, to_byte_buffer
from railtempo.operators.arrays import concat_ranges

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WHITESPACE_CHARACTERS = " \t\n\v\f\r"

# One base for each of two independent hashes. Both must be odd to be invertible modulo 2**64.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Used directly in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column | str) -> Column:
    """Split text into an ordered array of words. Null text gives an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITESPACE_PATTERN), "")


def word_count(text: Column | str) -> Column:
    """Return the number of words in the text, or 0 for null."""
    return F.size(split_words(text)).cast("long")


def sanitize_text(text: Column | str) -> Column:
    """Make text safe to pass to Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()


class WordIndex:
    """Indexes words consecutively across a batch of texts. Text `i` contains words `bounds[i]:bounds[i + 1]`."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_bounds = to_byte_buffer(texts)
        self._in_word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        next_in_word = np.append(self._in_word, False)
        prev_in_word = np.append(False, self._in_word)
        is_continuation = next_in_word & prev_in_word
        is_continuation[self.text_bounds] = False
        self.starts = np.flatnonzero(next_in_word ^ is_continuation)
        self.ends = np.flatnonzero(prev_in_word ^ is_continuation)
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def window_hashes(
        self, window_counts: np.ndarray, widths: np.ndarray | int, lanes: int
    ) -> list[np.ndarray]:
        """Compute Rabin-Karp hashes of the first `window_counts[i]` sliding windows of `widths[i]` words in text `i`.

        `lanes` is the number of independent hashes, 1 or 2. A window's hash is a polynomial in its word hashes,
        modulo 2**64. It is computed from prefix sums, so the cost is independent of the window width.
        """
        dict_encoded = to_binary_array(
            self.data[self._in_word], lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        digests = b"".join(
            map(
                xxhash.xxh3_128_digest,
                dict_encoded.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        word_hashes = np.frombuffer(digests, np.uint64).reshape(-1, 2)
        word_ids = dict_encoded.indices.to_numpy()
        window_starts = concat_ranges(self.bounds[:-1], window_counts)
        window_ends = window_starts + np.repeat(
            np.broadcast_to(widths, window_counts.shape), window_counts
        )
        hashes = []
        for lane, base in enumerate(_HASH_BASES[:lanes]):
            prefix_sums = np.append(
                np.uint64(0),
                (word_hashes[word_ids, lane] * _powers(base, len(word_ids))).cumsum(),
            )
            hashes.append(
                (prefix_sums[window_ends] - prefix_sums[window_starts])
                * _powers(pow(base, -1, 1 << 64), len(word_ids))[window_starts]
            )
        return hashes
