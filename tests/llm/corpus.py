"""Synthetic test documents and reference implementations for checking results."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two\n\nWORDS  ",
    "no\xa0break and\x85other \x1c spaces\xa0 \nhere",
    "Ünïcode É é e\u0301 ΟΔΟΣ İ 日本語のテキスト。 🙂👩\u200d🔬 \x00 \ufffd \ufeff",
    "it's <|endoftext|> <s> ▁marked ▁ ▁▁ # $1,000.50, a.b,c",
    "a" * 3000,
    " " * 100 + "x" + " " * 37,
]
# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    "row key version size count node shard slot target copies ids decoded kept tree n_tokens n_words n_removed step "
    "stratum component_id n_links draw weight quality edits length vector"
).split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: object, num_words: int) -> str:
    """Generate `num_words` seeded random words with punctuation and line breaks."""
    rng = random.Random(str(seed))
    random_words = (
        "".join(rng.choices("etaoinshrdlué", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0]
        for word in random_words
    ).strip()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) tuples, optionally followed by lang and source."""
    rows_with_defaults = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or None)
        for row in rows
    ]
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows_with_defaults],
        DOCUMENT_SCHEMA,
    )
    return spark.createDataFrame(table).repartition(3)


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return rows covering edge-case and very long texts, a duplicate row, one ID with two texts, and null IDs."""
    duplicate_row = (first_id - 1, prose("repeated", 60))
    extra_rows = [
        (first_id - 2, prose("one", 70)),
        (first_id - 2, prose("other", 80)),
        (-5, prose("long", 40_000)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        duplicate_row,
        duplicate_row,
        *extra_rows,
        (None, prose("no id", 55)),
        (None, None),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CLASHING_COLUMNS})


def assert_passed_through(result: list, *overwritten_columns: str) -> None:
    assert all(
        row[name] == "mine"
        for row in result
        for name in CLASHING_COLUMNS
        if name not in overwritten_columns
    )


def read_sample_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def min_component_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum non-null ID in each row's connected component. `edges` are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for row in merged:
                components[row] = merged
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]
