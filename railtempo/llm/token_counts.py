"""Incremental token counts, updated after edits without re-encoding whole documents.

Each document stores a segment tree whose leaves are short runs of complete pre-tokens. Each node holds the character
and token counts of its subtree, so the root holds the totals. An edit locates its leaves by character offset,
re-encodes only those leaves and any neighbour whose boundary may have moved, and updates their ancestors' sums.
"""

import base64
import re
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtempo.llm.batches import pieces
from railtempo.llm.tables import pack_row, unpack_row
from railtempo.llm.vocabularies import cache_per_worker
from railtempo.llm.words import sanitize_text
from railtempo.operators.joins import lookup_join
from railtempo.operators.ordered import with_running_aggregates, running_sum
from railtempo.storage.scratch import materialize, materialize_with_metric

TokenCounter = Callable[[str], int]

LEAF_CHARS = 256
EDITS_PER_PASS = 10_000
# Pre-tokenization regex used with byte-level BPE rank files.
PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Digits, plus the Latin, Thai, kana and Han characters classified as letters in every Unicode version.
_LETTER_OR_DIGIT_PATTERN = (
    r"[0-9A-Za-z\u0e01-\u0e2e\u3041-\u3094\u30a1-\u30fa\u4e00-\u9fa5]"
)
_PUNCTUATION_PATTERN = f"[{re.escape(string.punctuation)}、。「」！（），：；？]"
# Regardless of context, a pre-token ends where whitespace follows non-whitespace, and where punctuation follows a
# letter or digit. The second rule splits text that has no spaces, such as Chinese or minified code.
_LEAF_PATTERN = re.compile(
    rf".{{{LEAF_CHARS - 1},}}?(?:\S(?=[ \t\r\n])|{_LETTER_OR_DIGIT_PATTERN}(?={_PUNCTUATION_PATTERN}))|.+",
    re.DOTALL,
)
_TREE_TYPE = pa.struct({"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())})
_TOKEN_COUNT_SCHEMA = "text string, tree struct<chars array<int>, tokens array<int>>, n_tokens long, n_encoded_chars long"
_RESULT_COLUMNS = ["text", "tree", "n_tokens", "n_encoded_chars"]


def token_counter(ranks: bytes) -> TokenCounter:
    """Build a token counter from the contents of a `.tiktoken` rank file, with no special tokens."""
    mergeable_ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks.splitlines())
    }
    encode = tiktoken.Encoding(
        "ranks",
        pat_str=PRE_TOKENIZER_PATTERN,
        mergeable_ranks=mergeable_ranks,
        special_tokens={},
    ).encode_ordinary
    return lambda text: len(encode(text))


def _build_sum_tree(leaves: Sequence[int]) -> list[int]:
    capacity = 1 << max(len(leaves) - 1, 0).bit_length()
    nodes = [0] * capacity + list(leaves) + [0] * (capacity - len(leaves))
    for node in range(capacity - 1, 0, -1):
        nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
    return nodes


class CountedText:
    """A text and its segment tree. Node 1 is the root, node `i` has children `2i` and `2i + 1`; leaves may be empty."""

    def __init__(
        self, text: str, chars: list[int], tokens: list[int], encoded_chars: int
    ):
        self.text = text
        self.chars = chars
        self.tokens = tokens
        self.encoded_chars = encoded_chars

    @classmethod
    def of(cls, text: str, counter: TokenCounter) -> "CountedText":
        leaves = _LEAF_PATTERN.findall(text)
        return cls(
            text,
            _build_sum_tree([len(leaf) for leaf in leaves]),
            _build_sum_tree([counter(leaf) for leaf in leaves]),
            len(text),
        )

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing `position`, clamped to the text bounds."""
        node = 1
        start = 0
        position = max(min(position, len(self.text) - 1), 0)
        while node < len(self.chars) // 2:
            node *= 2
            if position >= start + self.chars[node]:
                start, node = start + self.chars[node], node + 1
        return node, start

    def edit(
        self, start: int, length: int, replacement: str, counter: TokenCounter
    ) -> None:
        """Replace `length` characters at `start`, clamped to the text bounds, and update the counts."""
        start = min(max(start, 0), len(self.text))
        end = min(start + max(length, 0), len(self.text))
        # A leaf boundary depends on both adjacent characters, so extend the region by one character at each end.
        (first_leaf, first_start), (last_leaf, last_start) = self._leaf_at(
            start - 1
        ), self._leaf_at(end)
        region = (
            self.text[first_start:start]
            + replacement
            + self.text[end : last_start + self.chars[last_leaf]]
        )
        leaves = (
            _LEAF_PATTERN.findall(region) if len(region) > 2 * LEAF_CHARS else [region]
        )
        self.text = self.text[:start] + replacement + self.text[end:]
        self.chars = self._with_leaves(
            self.chars, first_leaf, last_leaf, [len(leaf) for leaf in leaves]
        )
        self.tokens = self._with_leaves(
            self.tokens, first_leaf, last_leaf, [counter(leaf) for leaf in leaves]
        )
        self.encoded_chars += len(region)

    @staticmethod
    def _with_leaves(
        nodes: list[int], first: int, last: int, leaves: list[int]
    ) -> list[int]:
        """Replace leaves `first` through `last`. If the new leaves don't fit, rebuild the tree from the leaf counts."""
        free_slots = last + 1 - first - len(leaves)
        if free_slots < 0:
            return _build_sum_tree(
                [
                    leaf
                    for leaf in nodes[len(nodes) // 2 : first]
                    + leaves
                    + nodes[last + 1 :]
                    if leaf
                ]
            )
        nodes[first : last + 1] = leaves + [0] * free_slots
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
        return nodes


def _compute_token_counts(
    df: DataFrame, get_counted_texts: Callable[[pa.RecordBatch], list[CountedText]]
) -> DataFrame:
    def process_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        counted_texts = get_counted_texts(chunk)
        columns = [
            pa.array([counted.text for counted in counted_texts], chunk["text"].type),
            pa.array(
                [(counted.chars, counted.tokens) for counted in counted_texts],
                _TREE_TYPE,
            ),
            pa.array([counted.tokens[1] for counted in counted_texts], pa.int64()),
            pa.array([counted.encoded_chars for counted in counted_texts], pa.int64()),
        ]
        return pa.record_batch([chunk["row"], *columns], ["row", *_RESULT_COLUMNS])

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            process_chunk(batch[row_slice])
            for batch in batches
            for row_slice in pieces(batch["text"])
        )

    return df.mapInArrow(
        process_batches, f"{df.select('row').schema.toDDL()}, {_TOKEN_COUNT_SCHEMA}"
    )


def _pack_passthrough_columns(documents: DataFrame, *columns: str) -> DataFrame:
    """Select `text` and `columns`, and pack the rest into the `row` struct so that nothing is serialized twice."""
    packed = pack_row(
        documents, text=sanitize_text("text"), **{name: F.col(name) for name in columns}
    )
    return packed.withColumn("row", F.col("row").dropFields(*_RESULT_COLUMNS))


def count_tokens(documents: DataFrame, ranks_file: str) -> DataFrame:
    """Add `tree` and `n_tokens` to each document (doc_id, text). Store the result to pass to `apply_edits` later.

    `n_encoded_chars` is the number of characters encoded, here the full text. Null text becomes empty and has no
    tokens. Rows are processed independently, so duplicates and null IDs are preserved. Other columns pass through,
    except that the output columns overwrite any with the same name.
    """
    get_counter = cache_per_worker(documents.sparkSession, ranks_file, token_counter)

    def build_counted_texts(batch: pa.RecordBatch) -> list[CountedText]:
        return [
            CountedText.of(text, get_counter()) for text in batch["text"].to_pylist()
        ]

    return unpack_row(
        _compute_token_counts(
            _pack_passthrough_columns(documents), build_counted_texts
        ),
        *_RESULT_COLUMNS,
    )


def apply_edits(
    counted_documents: DataFrame,
    edits: DataFrame,
    ranks_file: str,
    edits_per_pass: int = EDITS_PER_PASS,
) -> DataFrame:
    """Apply `edits`, updating `text`, `tree` and `n_tokens`. `n_encoded_chars` counts the characters re-encoded.

    An edit (doc_id, revision, start, length, replacement) replaces `length` code points at the zero-based offset
    `start` in the text produced by earlier revisions. Documents with over `edits_per_pass` edits take multiple passes.

    Edits are deduplicated and applied in descending `start` order within a revision. Positions are clamped to the text.
    A null length is treated as 0, a null replacement as empty, and a null revision sorts first. Edits with a null start
    or a null or unknown `doc_id` are ignored. Edits apply to every row with a matching `doc_id`.
    """
    get_counter = cache_per_worker(
        counted_documents.sparkSession, ranks_file, token_counter
    )

    def apply_batch_edits(batch: pa.RecordBatch) -> list[CountedText]:
        counted_texts = []
        for row in batch.select(
            ["text", "tree", "n_encoded_chars", "edits"]
        ).to_pylist():
            counted_texts.append(
                counted := CountedText(
                    row["text"], **row["tree"], encoded_chars=row["n_encoded_chars"]
                )
            )
            for edit in row["edits"] or []:
                counted.edit(
                    edit["start"], edit["length"], edit["replacement"], get_counter()
                )
        return counted_texts

    valid_edits = edits.dropna(subset=["doc_id", "start"]).select(
        "doc_id",
        "revision",
        F.col("start").cast("long"),
        F.bitwise_not(F.col("start").cast("long")).alias("backwards"),
        F.coalesce("length", F.lit(0)).cast("long").alias("length"),
        sanitize_text("replacement").alias("replacement"),
    )
    sort_columns = ["revision", "backwards", "length", "replacement"]
    numbered_edits = with_running_aggregates(
        valid_edits.distinct(),
        ["doc_id"],
        sort_columns,
        {"number": running_sum(F.lit(1))},
    )
    edit_struct = F.struct("number", "start", "length", "replacement")
    edit_groups = numbered_edits.groupBy(
        "doc_id", F.floor(F.col("number") / edits_per_pass).alias("turn")
    )
    edit_groups = edit_groups.agg(
        F.sort_array(F.collect_list(edit_struct)).alias("edits")
    )
    edit_groups, last_pass = materialize_with_metric(edit_groups, F.max("turn"))

    def join_edits(df: DataFrame, pass_index: int) -> DataFrame:
        pass_edits = edit_groups.filter(F.col("turn") == pass_index).drop("turn")
        return lookup_join(
            df.withColumn("doc_id", F.col("row.doc_id")), pass_edits, "doc_id", "left"
        ).drop("doc_id")

    df = _pack_passthrough_columns(counted_documents, "tree").withColumn(
        "n_encoded_chars", F.lit(0)
    )
    df, completed_dfs = _compute_token_counts(join_edits(df, 0), apply_batch_edits), []
    for pass_index in range(1, (last_pass or 0) + 1):
        joined = materialize(join_edits(df, pass_index))
        completed_dfs.append(joined.filter(F.col("edits").isNull()).drop("edits"))
        df = _compute_token_counts(
            joined.filter(F.col("edits").isNotNull()), apply_batch_edits
        )
    return unpack_row(
        reduce(DataFrame.unionByName, completed_dfs, df), *_RESULT_COLUMNS
    )
