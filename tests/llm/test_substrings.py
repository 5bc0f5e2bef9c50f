"""Tests that rolling-hash substring deduplication removes the same words as exact n-gram counting."""

import random
from collections import Counter
from hashlib import sha256

import pytest

from railtempo.llm.queries import repeated_passages
from railtempo.llm.substrings import remove_repeated_passages
from tests.conftest import LARGE_DATA_CONF, settings
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    make_edge_case_rows,
    read_sample_rows,
    with_clashing_columns,
    words,
)
from tests.support.compare import assert_rows_equal


def remove_repeated_spans(texts, width):
    tokens_per_doc = [words(text) for text in texts]
    ngrams_per_doc = [
        [" ".join(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]
        for tokens in tokens_per_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    for tokens, ngrams in zip(tokens_per_doc, ngrams_per_doc):
        removed_indices = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(width)
        }
        yield [word for i, word in enumerate(tokens) if i not in removed_indices], len(
            removed_indices
        )


def test_removes_repeated_ngrams_from_sample(spark, sample_dir):
    sample_rows = read_sample_rows(sample_dir)
    expected = [
        (
            row["doc_id"],
            len(kept_words) + num_removed,
            num_removed,
            sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for row, (kept_words, num_removed) in zip(
            sample_rows, remove_repeated_spans([row["text"] for row in sample_rows], 35)
        )
    ]
    assert_rows_equal(repeated_passages(spark, sample_dir), expected)


@pytest.mark.parametrize("width", [1, 6])
def test_random_texts_and_edge_case_rows_match_reference_implementation(spark, width):
    rng = random.Random(width)
    rows = [
        *((n, " ".join(rng.choices("abcdA", k=rng.randrange(60)))) for n in range(150)),
        *make_edge_case_rows(),
    ]
    with settings(spark, LARGE_DATA_CONF):
        result = remove_repeated_passages(
            with_clashing_columns(documents(spark, rows)), width
        ).collect()
    expected = [
        (n, *output)
        for (n, _), output in zip(
            rows, remove_repeated_spans([text for _, text in rows], width)
        )
    ]
    assert_rows_equal(
        [(row.doc_id, words(row.text), row.n_removed) for row in result], expected
    )
    assert_passed_through(result, "n_removed")


def test_removes_passages_repeated_across_arrow_batches(spark):
    common = "all of these texts say so"
    rare = "only three say this"
    texts = [
        f"a{n} {common if n % 3 else ''} b{n} {rare if n in (5, 100, 299) else ''} c{n}"
        for n in range(300)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        result = remove_repeated_passages(
            documents(spark, enumerate(texts)), 4
        ).collect()
    expected = [
        (n, *output) for n, output in enumerate(remove_repeated_spans(texts, 4))
    ]
    assert_rows_equal(
        [(row.doc_id, words(row.text), row.n_removed) for row in result], expected
    )


def test_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    texts = [
        " start\na b c\td e f  middle\n\nend ",
        "x  a b c y\nd e f\n",
        "a b",
        "z z z z",
        None,
    ]
    result = (
        remove_repeated_passages(documents(spark, enumerate(texts)), 3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [
        " start\nmiddle\n\nend ",
        "x  y",
        "a b",
        "",
        None,
    ]
    assert [row.removed_spans for row in result] == [
        [(1, 7)],
        [(1, 4), (5, 8)],
        [],
        [(0, 4)],
        [],
    ]


def test_removes_many_spans_from_long_text_without_python_udf(spark):
    unique_words = [f"é{n}\x0b" for n in range(30_000)]
    result_df = remove_repeated_passages(
        documents(spark, [(1, "\f" + "a b c ".join([*unique_words, ""]))]), 3
    )
    assert "EvalPython" not in result_df._jdf.queryExecution().executedPlan().toString()
    [row] = result_df.collect()
    assert row.text == "\f" + "".join(unique_words).rstrip() and len(
        row.removed_spans
    ) == len(unique_words)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
