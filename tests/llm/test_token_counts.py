"""Tests that incrementally updated token counts match a full re-encoding of the edited text."""

from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from railtempo.llm.token_counts import (
    LEAF_CHARS,
    CountedText,
    apply_edits,
    count_tokens,
    token_counter,
)
from railtempo.llm.vocabularies import get_tokenizer_path
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)
from tests.support.compare import assert_rows_equal

RANKS_FILE = get_tokenizer_path("byte_bpe_50k.tiktoken")
EDIT_SCHEMA = "doc_id long, revision long, start long, length long, replacement string"
UNSPACED_TEXTS = [
    "列車は遅れています。次の駅まで、あと五分（予定）。",
    '{"stop":"it\'s","delay":-12.5,"ids":[3,4]},',
]
FRAGMENTS = st.lists(
    st.sampled_from(
        [
            *" \n\xa0'sé7.🙂駅。",
            "the",
            prose(0, 50),
            *(9 * text for text in UNSPACED_TEXTS),
        ]
    ),
    max_size=25,
)


@pytest.fixture(scope="module")
def count():
    return token_counter(Path(RANKS_FILE).read_bytes())


@settings(max_examples=300, deadline=None, database=None)
@given(FRAGMENTS, st.data())
def test_count_stays_exact_after_edits_near_leaf_boundaries(count, fragments, data):
    text = "".join(fragments)
    counted_text = CountedText.of(text, count)
    for _ in range(4):
        leaf_lengths = counted_text.chars[len(counted_text.chars) // 2 :]
        boundary = sum(leaf_lengths[: data.draw(st.integers(0, len(leaf_lengths)))])
        start = max(boundary + data.draw(st.integers(-2, 2)), 0)
        length = data.draw(st.sampled_from([0, 1, 2, 700]))
        replacement = "".join(data.draw(FRAGMENTS))
        counted_text.edit(start, length, replacement, count)
        text = text[:start] + replacement + text[start + length :]
        assert (counted_text.text, counted_text.chars[1], counted_text.tokens[1]) == (
            text,
            len(text),
            count(text),
        )


@pytest.mark.parametrize(
    "text", [prose(1, 50_000), *(9000 * text for text in UNSPACED_TEXTS)], ids=range(3)
)
def test_edit_reencodes_only_nearby_text(count, text):
    counted_text = CountedText.of(text, count)
    encoded_chars_before = counted_text.encoded_chars
    counted_text.edit(100_000, 3, "new words", count)
    assert counted_text.encoded_chars - encoded_chars_before < 3 * LEAF_CHARS
    assert counted_text.tokens[1] == count(counted_text.text)


def test_applies_edge_case_edits_to_stored_trees_in_multiple_passes(spark, tmp_path):
    rows = [(1, "one two three"), (2, "abcdef"), (3, "busy"), *make_edge_case_rows()]
    count_tokens(
        with_clashing_columns(documents(spark, rows)), RANKS_FILE
    ).write.parquet(str(tmp_path / "trees"))
    edits = [
        *[(1, 1, 4, 3, "2")] * 2,
        (1, 2, 99, 5, "!"),
        (1, None, -4, None, ">"),
        (2, 1, 1, 1, "BB"),
        (2, 1, 4, 1, None),
        (2, 5, None, 1, "ignored"),
        (None, 1, 0, 1, "ignored"),
        (77, 1, 0, 1, "ignored"),
        (999, 1, 0, 0, "both "),
        (1000, 1, 0, 0, "was null"),
        *((3, revision, 0, 0, f"{revision} ") for revision in range(8)),
    ]
    trees_df = spark.read.parquet(str(tmp_path / "trees"))
    result = apply_edits(
        trees_df,
        spark.createDataFrame(edits, EDIT_SCHEMA),
        RANKS_FILE,
        edits_per_pass=3,
    ).collect()

    edited_texts = {
        1: ">one2o three!",
        2: "aBBcdf",
        3: "7 6 5 4 3 2 1 0 busy",
        1000: "was null",
    }
    edited_texts[999] = "both " + dict(rows)[999]
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    texts = [(doc_id, edited_texts.get(doc_id, text or "")) for doc_id, text in rows]
    expected = [
        (doc_id, text, len(tokenizer.encode(text).ids), doc_id in edited_texts)
        for doc_id, text in texts
    ]
    assert_rows_equal(
        [
            (row.doc_id, row.text, row.n_tokens, row.n_encoded_chars > 0)
            for row in result
        ],
        expected,
    )
    assert_passed_through(result, "tree", "n_tokens")


def test_empty_input_returns_no_rows(spark):
    assert apply_edits(
        count_tokens(documents(spark, []), RANKS_FILE),
        spark.createDataFrame([], EDIT_SCHEMA),
        RANKS_FILE,
    ).isEmpty()
