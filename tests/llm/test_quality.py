"""Tests for quality metrics and the false rejection bound of calibrated cutoffs on held-out documents."""

import random
from collections import Counter
from fractions import Fraction
from math import comb

import pytest
from pyspark.sql import functions as F

from railtempo.llm.quality import (
    METRIC_COLUMNS,
    binomial_cdf,
    calibrate,
    apply_quality_rules,
    filter_by_quality,
    add_quality_metrics,
)
from railtempo.llm.queries import quality_verdicts
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    with_clashing_columns,
    words,
)
from tests.support.compare import assert_rows_equal, collect_rows

LABELS_SCHEMA = "doc_id long, quality int"


def compute_quality_metrics(text):
    tokens = words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    lines = [line for line in (text or "").split("\n") if words(line)]
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 50 or 100 * num_repeated > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        base_failed,
    )


def test_metrics_match_reference_implementation(spark):
    repeated_text = " ".join(words(prose("twice", 13)) * 2)
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "ab c d a bc d",
        "x\n\n \nx\nx \nx\r\n \n",
    ]
    texts += [prose(1, 49), prose(1, 50)]
    rows = [
        *enumerate(
            [
                *texts,
                f"{repeated_text} {prose(2, 26)}",
                f"{repeated_text} {prose(2, 25)}",
            ]
        ),
        *make_edge_case_rows(),
    ]
    result_df = add_quality_metrics(
        with_clashing_columns(documents(spark, rows))
    ).select("doc_id", *METRIC_COLUMNS, "base_failed")
    assert_rows_equal(
        result_df, [(doc_id, *compute_quality_metrics(text)) for doc_id, text in rows]
    )
    assert [compute_quality_metrics(text)[-1] for _, text in rows[5:9]] == [
        True,
        False,
        False,
        True,
    ]


def test_binomial_cdf_is_accurate_even_when_terms_underflow(spark):
    cases = [(0, 0), (0, 59), (3, 100), (100, 100), (940, 20_000)]
    result_df = spark.createDataFrame(cases, "k long, n long").select(
        binomial_cdf(F.col("k"), F.col("n"), 0.05)
    )
    expected = [
        Fraction(sum(comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n)
        for k, n in cases
    ]
    assert [cdf for (cdf,) in result_df.collect()] == pytest.approx(
        list(map(float, expected)), rel=1e-9
    )


def test_cutoffs_bound_false_rejection_rate_per_stratum_on_holdout_set(spark):
    # Bad documents outnumber and overlap the good ones, so minimizing total error would reject too many good ones.
    rng = random.Random(3)
    mean_symbols = {"prose": 20, "code": 200, None: 20, "rare": 20, "scarce": 20}
    rows = []
    for lang, count in [
        ("prose", 8000),
        ("code", 8000),
        (None, 8000),
        ("rare", 600),
        ("scarce", 600),
    ]:
        for i in range(count):
            is_good = i // 2 % 4 == 0
            num_symbols = int(
                rng.expovariate(1 / (mean_symbols[lang] * (1 if is_good else 8)))
            )
            rows.append((len(rows), lang, num_symbols, int(is_good)))
    metrics_df = spark.createDataFrame(
        rows, "doc_id long, lang string, n_symbols long, quality int"
    ).withColumns(
        {
            name: F.lit(value)
            for name, value in dict(
                n_words=1000, word_chars=5000, n_lines=9, n_dup_lines=0
            ).items()
        }
        | {
            "n_repeat_words": F.lit(0),
            "text_hash": F.col("doc_id"),
            "base_failed": F.lit(False),
        }
    )
    calibration_df = calibrate(metrics_df, metrics_df.filter("doc_id % 2 = 0"))
    by_stratum = {(row.stratum, row.pooled): row for row in calibration_df.collect()}
    assert set(by_stratum) == {
        ("prose", False),
        ("code", False),
        (None, False),
        (None, True),
    }
    assert all(row.p_value <= 0.05 / 4 for row in by_stratum.values())
    assert (
        by_stratum["code", False].cutoffs.symbols_per_word
        > 5 * by_stratum["prose", False].cutoffs.symbols_per_word
    )

    holdout_df = apply_quality_rules(
        metrics_df.filter("doc_id % 2 = 1"), calibration_df
    )
    for _, is_good, rejection_rate in (
        holdout_df.groupBy("lang", "quality")
        .agg(F.avg((~F.col("kept")).cast("int")))
        .collect()
    ):
        assert rejection_rate <= 0.05 if is_good else rejection_rate > 0.4


def test_sample_verdicts_match_labels_and_base_rules(spark, sample_dir):
    result = {row.doc_id: row for row in quality_verdicts(spark, sample_dir).collect()}
    expected = [
        (row["doc_id"], *compute_quality_metrics(row["text"]))
        for row in read_sample_rows(sample_dir)
    ]
    assert_rows_equal([row[:-1] for row in result.values()], expected)
    labelled_rows = [
        (result[label["doc_id"]], label["quality"])
        for label in read_sample_rows(sample_dir, "labels")
    ]
    assert all(
        row.kept == (quality == 1 and not row.base_failed)
        for row, quality in labelled_rows
    )


def test_only_base_rules_apply_when_good_examples_are_all_duplicates(spark):
    low_quality_text = " | ".join(words(prose("junk", 80)))
    rows = [
        *((n, prose("good", 80)) for n in range(200)),
        (200, low_quality_text),
        *make_edge_case_rows(),
    ]
    labels = [
        *((n, 1) for n in range(200)),
        (200, 0),
        (200, 0),
        (0, 0),
        (1, None),
        (None, 1),
        (4444, 1),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    filtered_df = filter_by_quality(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert_rows_equal(
        filtered_df,
        [
            row
            for row in collect_rows(docs_df)
            if not compute_quality_metrics(row[1])[-1]
        ],
    )


def test_empty_documents_and_labels_return_no_rows(spark):
    assert filter_by_quality(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    ).isEmpty()
