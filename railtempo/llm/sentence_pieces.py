"""SentencePiece encoding and decoding for BPE models, using a backtracking encoder.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is compatible, meaning that
re-encoding the pair's concatenated text yields the same two pieces. The encoder therefore needs no merge queue. It
takes the longest matching piece, tries shorter ones while the match is incompatible with the previous piece, and
backtracks when none is compatible (van Antwerpen and Neubeck, 2024).
"""

import re
from collections.abc import Iterator
from itertools import groupby
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from railtempo.llm.batches import to_list_array, lengths_to_offsets, pieces
from railtempo.llm.tables import pack_row, unpack_row
from railtempo.llm.vocabularies import SegmentEncoder, cache_per_worker, split_segments
from railtempo.llm.words import sanitize_text

SPACE_MARK = "\u2581"
_MAX_CACHED_PAIRS = 600_000
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class _BacktrackingEncoder:
    """BPE encoder for strings whose characters are all in the vocabulary."""

    def __init__(self, texts: dict[int, str], scores: dict[str, float]):
        self._scores, self._pairs = scores, {}
        # Drop unreachable pieces: if BPE doesn't rebuild a piece from its own characters, no encoding contains it.
        self._texts = {
            piece_id: text
            for piece_id, text in texts.items()
            if self._merged(text) == [text]
        }
        text_to_id = {text: piece_id for piece_id, text in self._texts.items()}
        self._lengths = {piece_id: len(text) for piece_id, text in self._texts.items()}
        self._shorter = {
            piece_id: next(
                (
                    text_to_id[text[:end]]
                    for end in range(len(text) - 1, 0, -1)
                    if text[:end] in text_to_id
                ),
                None,
            )
            for piece_id, text in self._texts.items()
        }
        # The automaton reports matches by end position, so match on reversed text to index them by start position.
        self._matcher = ahocorasick.Automaton()
        for piece_id, text in self._texts.items():
            self._matcher.add_word(text[::-1], piece_id)
        self._matcher.make_automaton()

    def _merged(self, text: str) -> list[str]:
        """Merge the highest-scoring adjacent pair (leftmost on ties) until no pair is in the vocabulary."""
        parts, get_score = list(text), self._scores.get
        while scores := [
            get_score(left + right, -inf) for left, right in zip(parts, parts[1:])
        ]:
            if (best_score := max(scores)) == -inf:
                break
            i = scores.index(best_score)
            parts[i] += parts.pop(i + 1)
        return parts

    def _compatible(self, left_id: int, right_id: int) -> bool:
        is_compatible = self._pairs.get(cache_key := left_id << 24 | right_id)
        if is_compatible is None:
            if len(self._pairs) == _MAX_CACHED_PAIRS:
                self._pairs.clear()
            pair_texts = [self._texts[left_id], self._texts[right_id]]
            is_compatible = self._pairs[cache_key] = (
                self._merged("".join(pair_texts)) == pair_texts
            )
        return is_compatible

    def encode(self, text: str) -> list[int]:
        """Encode `text` as piece IDs. Positions count remaining characters, and failed ones are never retried."""
        longest_matches = dict(reversed(list(self._matcher.iter(text[::-1]))))
        remaining, ids = len(text), []
        failed_bitset = bytearray(remaining // 8 + 1)
        piece_id = longest_matches.get(remaining - 1)
        while remaining:
            next_remaining = remaining - self._lengths[piece_id]
            if not failed_bitset[next_remaining >> 3] >> (next_remaining & 7) & 1 and (
                not ids or self._compatible(ids[-1], piece_id)
            ):
                ids.append(piece_id)
                remaining = next_remaining
                piece_id = longest_matches.get(next_remaining - 1)
            elif (piece_id := self._shorter[piece_id]) is None:
                failed_bitset[remaining >> 3] |= 1 << (remaining & 7)
                piece_id = ids.pop()
                remaining += self._lengths[piece_id]
        return ids


class SentencePieceModel:
    """A SentencePiece BPE model with byte fallback and no normalization. Unsupported models raise `ValueError`."""

    def __init__(self, serialized: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(serialized)
        piece_types = model.SentencePiece
        trainer = model.trainer_spec
        normalizer = model.normalizer_spec
        vocab = dict(enumerate(model.pieces))
        texts = {
            piece_id: e.piece.replace(SPACE_MARK, " ")
            for piece_id, e in vocab.items()
            if e.type == piece_types.NORMAL
        }
        self._alphabet = frozenset(text for text in texts.values() if len(text) == 1)
        requirements = {
            "be of the merge type": trainer.model_type == trainer.BPE,
            "fall back on bytes": trainer.byte_fallback,
            "not normalize": not normalizer.precompiled_charsmap
            and not normalizer.remove_extra_whitespaces,
            "mark spaces before words": normalizer.escape_whitespaces
            and not trainer.treat_whitespace_as_suffix,
            "have only learned pieces": not {e.type for e in model.pieces}
            & {piece_types.USER_DEFINED, piece_types.UNUSED},
            "have a piece for each character of a piece": self._alphabet.issuperset(
                "".join(texts.values())
            ),
            "have no piece that spans words": len(
                split_segments(pa.array(texts.values()))[0]
            )
            == len(texts),
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"the model must {' and '.join(unmet)}")

        self._prefix = " " if normalizer.add_dummy_prefix else ""
        self._byte_ids = {
            int(e.piece[1:-1], 16): piece_id
            for piece_id, e in vocab.items()
            if e.type == piece_types.BYTE
        }
        self._backtracker = _BacktrackingEncoder(
            texts, {text: vocab[piece_id].score for piece_id, text in texts.items()}
        )
        self._encoder = SegmentEncoder(self._encode_segments)

        self._unknown = trainer.unk_id
        self._is_visible = np.array(
            [entry.type != piece_types.CONTROL for entry in model.pieces]
        )
        special_surfaces = {
            piece_id: bytes([byte]) for byte, piece_id in self._byte_ids.items()
        }
        special_surfaces[self._unknown] = trainer.unk_surface.encode()
        # Surface forms of all pieces: first the mid-text forms, then the start-of-text forms without the dummy prefix.
        self._surfaces = pa.array(
            special_surfaces.get(piece_id)
            or texts.get(piece_id, "").removeprefix(prefix).encode()
            for prefix in ("", self._prefix)
            for piece_id in vocab
        )

    def _encode_segment(self, segment: str) -> list[int]:
        if self._alphabet.issuperset(segment):
            return self._backtracker.encode(segment)
        ids = []
        for in_vocab, characters in groupby(segment, self._alphabet.__contains__):
            run = "".join(characters)
            ids += (
                self._backtracker.encode(run)
                if in_vocab
                else [self._byte_ids[byte] for byte in run.encode()]
            )
        return ids

    def _encode_segments(self, segments: list[str]) -> pa.ListArray:
        return pa.array(
            [self._encode_segment(segment) for segment in segments],
            pa.list_(pa.int32()),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        unescaped = pc.replace_substring(texts, SPACE_MARK, " ")
        prefixed = pc.binary_replace_slice(unescaped, 0, 0, self._prefix)
        return self._encoder.encode(
            pc.if_else(pc.equal(unescaped, ""), unescaped, prefixed)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._is_visible)), ids, self._unknown)
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        is_visible = self._is_visible[ids]
        ids = ids[is_visible]
        offsets = offsets - np.searchsorted(np.flatnonzero(~is_visible), offsets)
        ids[offsets[:-1][np.diff(offsets) > 0]] += len(self._is_visible)
        joined = pc.binary_join(to_list_array(self._surfaces.take(ids), offsets), b"")
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                raw.decode(errors="surrogateescape") for raw in joined.to_pylist()
            )
            return pa.array(
                [_ESCAPED_BYTE_PATTERN.sub("\ufffd", text) for text in escaped]
            )


def encode_pieces(
    documents: DataFrame, model_file: str, decode: bool = False
) -> DataFrame:
    """Tokenize each row's full `text` into an `ids` column, without BOS or EOS tokens. Requires no shuffle.

    If `decode` is set, the same pass also decodes the IDs into a `decoded` column. Null or empty text yields no IDs.
    Rows are encoded independently, so duplicates and rows with null IDs are preserved. Other columns pass through,
    but existing columns with the same names as the added ones are overwritten.
    """
    get_model = cache_per_worker(documents.sparkSession, model_file, SentencePieceModel)

    @F.arrow_udf("ids array<int>, decoded string")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in (
            get_model().encode(texts[row_slice])
            for texts in batches
            for row_slice in pieces(texts)
        ):
            decoded = (
                get_model().decode(ids) if decode else pa.nulls(len(ids), pa.string())
            )
            yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    encoded_df = pack_row(documents, encoded=encode_udf(sanitize_text("text"))).select(
        "row", "encoded.*"
    )
    return (
        unpack_row(encoded_df, "ids", "decoded")
        if decode
        else unpack_row(encoded_df, "ids")
    )


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's `ids` into a `decoded` column, overwriting any existing column with that name.

    A null list decodes to an empty string, and control IDs are skipped. Null or out-of-vocabulary IDs decode to the
    unknown piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    get_model = cache_per_worker(df.sparkSession, model_file, SentencePieceModel)

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return get_model().decode(ids)

    return df.withColumn("decoded", decode_udf(F.col("ids").cast("array<long>")))
