"""Shingle sets, MinHash signatures and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch flips one bit per MinHash value. Values shared by two sets cancel in the XOR of their sketches, so its
popcount reflects only the values that differ. The estimate therefore becomes more precise as similarity increases.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from math import ceil, exp, log, log1p, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from railtempo.llm.batches import lengths_to_offsets, pieces
from railtempo.llm.words import WordIndex

NUM_PERMUTATIONS = 256
SKETCH_BITS = 1024
# A pair is pruned only if its estimate is this many standard deviations below the threshold.
_MARGIN = 6


def _generate_odd_multipliers(namespace: str, count: int) -> np.ndarray:
    return np.array(
        [
            xxhash.xxh3_64_intdigest(namespace.encode(), seed) | 1
            for seed in range(count)
        ],
        np.uint64,
    )


_PERMUTATIONS = _generate_odd_multipliers("permutation", NUM_PERMUTATIONS).astype(
    np.uint32
)
_BAND_MULTIPLIERS = _generate_odd_multipliers("band", NUM_PERMUTATIONS)
_BIT_MULTIPLIERS = _generate_odd_multipliers("bit", NUM_PERMUTATIONS)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Texts match if the Jaccard similarity of their shingle sets is at least `threshold`.

    `miss_rate` is the maximum LSH false negative rate: the probability that a pair exactly at the threshold shares no
    band. The rate is lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-5

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0.1 <= self.threshold < 1
            or not 1e-10 <= self.miss_rate < 1
        ):
            raise ValueError(
                "needs shingles of a word or more, a threshold in [0.1, 1) and a miss rate in [1e-10, 1)"
            )

    def banding(self) -> tuple[int, int]:
        """Return the number of LSH bands and rows per band, using as many rows as `miss_rate` allows."""
        for rows_per_band in range(16, 0, -1):
            n_bands = ceil(
                log(self.miss_rate) / log1p(-(self.threshold**rows_per_band))
            )
            if n_bands * rows_per_band <= NUM_PERMUTATIONS:
                break
        return n_bands, rows_per_band

    def least_estimate(self) -> float:
        """Return the minimum `estimate_jaccard` value at which a pair still needs exact verification."""
        load_factor = 2 * NUM_PERMUTATIONS * (1 - self.threshold) / SKETCH_BITS
        minhash_variance = self.threshold * (1 - self.threshold) / NUM_PERMUTATIONS
        sketch_variance = (
            SKETCH_BITS
            * (exp(4 * load_factor) - 1 - 4 * load_factor)
            / (4 * NUM_PERMUTATIONS) ** 2
        )
        # Widen the margin by two MinHash values to allow for skew at small counts.
        return (
            self.threshold
            - _MARGIN * sqrt(minhash_variance + sketch_variance)
            - 2 / NUM_PERMUTATIONS
        )

    def reached(
        self, intersection_sizes: np.ndarray, total_sizes: np.ndarray
    ) -> np.ndarray:
        """Check whether each pair's exact Jaccard similarity meets the threshold. `total_sizes` is |A| + |B|."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return ratio.denominator * intersection_sizes >= ratio.numerator * (
            total_sizes - intersection_sizes
        )


class ShingleSets:
    """Sorted 64-bit hashes of each text's distinct shingles, computed after ASCII lowercasing.

    A text with fewer than `shingle_words` words yields one shingle of all its words. A text with no words yields none.
    """

    def __init__(self, texts: pa.Array, shingle_words: int):
        chunks = [self._of_piece(texts[rows], shingle_words) for rows in pieces(texts)]
        self.hashes, self.sizes = (np.concatenate(arrays) for arrays in zip(*chunks))
        self.bounds = lengths_to_offsets(self.sizes)

    @staticmethod
    def _of_piece(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
        words = WordIndex(pc.ascii_lower(texts))
        widths = np.clip(words.counts, 1, shingle_words)
        counts = words.counts - widths + 1
        [hashes], offsets = words.window_hashes(
            counts, widths, lanes=1
        ), lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first_occurrence = hashes != np.roll(hashes, 1)
        is_first_occurrence[offsets[:-1][counts > 0]] = True
        return hashes[is_first_occurrence], np.diff(
            lengths_to_offsets(is_first_occurrence)[offsets]
        )

    def __getitem__(self, row: int) -> np.ndarray:
        return self.hashes[self.bounds[row] : self.bounds[row + 1]]

    def digests(self) -> np.ndarray:
        """Return a 128-bit digest of each set as two int64 values."""
        digest_bytes = b"".join(
            xxhash.xxh3_128_digest(self[row]) for row in range(len(self.sizes))
        )
        return np.frombuffer(digest_bytes, np.int64).reshape(-1, 2)

    def samples(self) -> np.ndarray:
        """Return each set's MinHash signature (its minimum hash per permutation), or zeros for an empty set."""
        values = (self.hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        non_empty = self.sizes > 0
        permuted = np.empty_like(values)
        starts = self.bounds[:-1][non_empty]
        minhashes = np.zeros((len(self.sizes), NUM_PERMUTATIONS), np.uint64)
        minima = [
            np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), starts)
            for multiplier in _PERMUTATIONS
        ]
        minhashes[non_empty] = np.transpose(minima)
        return minhashes


def compute_band_keys(
    minhashes: np.ndarray, n_bands: int, rows_per_band: int
) -> np.ndarray:
    """Compute an LSH bucket key per set and band. Sets that agree on all of a band's values get the same key."""
    return (
        (minhashes * _BAND_MULTIPLIERS)[:, : n_bands * rows_per_band]
        .reshape(-1, n_bands, rows_per_band)
        .sum(axis=2)
        .view(np.int64)
    )


def compute_odd_sketches(minhashes: np.ndarray) -> np.ndarray:
    """Hash each set's MinHash values to bit positions and pack the parity of each position into 64-bit words."""
    bit_positions = (
        minhashes * _BIT_MULTIPLIERS // np.uint64(2**64 // SKETCH_BITS)
    ).astype(np.int64)
    flat_indices = bit_positions + SKETCH_BITS * np.arange(len(minhashes))[:, None]
    parities = (
        np.bincount(
            flat_indices.ravel(), minlength=len(minhashes) * SKETCH_BITS
        ).astype(np.uint8)
        & 1
    )
    return np.packbits(parities).view(np.int64).reshape(-1, SKETCH_BITS // 64)


def estimate_jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from odd sketches. The last axis holds the 64-bit words; other axes broadcast."""
    left, right = left.view(np.uint64), right.view(np.uint64)
    hamming_distance = sum(
        np.bitwise_count(left[..., w] ^ right[..., w]).astype(np.int16)
        for w in range(SKETCH_BITS // 64)
    )
    return 1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log(
        np.maximum(1 - 2 * hamming_distance / SKETCH_BITS, 1e-9)
    )
