"""Tests that each pipeline stage's output feeds the next and that clean documents pass through unchanged."""

from collections import Counter
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from railtempo.llm.queries import SENTENCEPIECE_MODEL
from railtempo.llm.tables import materialize_and_free_shuffles
from railtempo.llm.vocabularies import get_tokenizer_path
from railtempo.storage.scratch import new_scratch_path
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
    words,
)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Create a corpus directory with labels for the synthetic documents and an empty documents table."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [*((n, 1) for n in range(80)), (200, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    documents(spark, []).write.parquet(str(corpus_dir / "documents.parquet"))
    return str(corpus_dir)


def test_each_stage_produces_expected_output_on_synthetic_corpus(spark, corpus):
    clean = {n: prose(n, 120) for n in range(100)}
    passage = prose("passage", 60)
    low_quality = {
        200: " ### ".join(words(prose(200, 90))),
        201: " *** ".join(words(prose(201, 90))),
        202: "short",
        203: None,
    }
    duplicates = {300: clean[0], 301: f"{clean[1]} and more"}
    overlapping = {
        400: f"{prose(400, 100)}\n{passage}",
        401: f"{passage} {prose(401, 100)}",
        402: passage,
    }
    texts_by_id = clean | low_quality | duplicates | overlapping
    docs_df = documents(
        spark, [(n, text, "en", "abc"[n % 3]) for n, text in texts_by_id.items()]
    )
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize_and_free_shuffles(stage(spark, docs_df, corpus))
        outputs.append(docs_df.collect())

    assert all(
        row.__fields__ == DOCUMENT_SCHEMA.names and row.n_chars == len(row.text)
        for rows in outputs[:-1]
        for row in rows
    )
    filtered, deduplicated, trimmed, mixed = (
        {row.doc_id: row.text for row in rows} for rows in outputs[:-1]
    )
    assert filtered == clean | duplicates | overlapping
    assert deduplicated == clean | overlapping
    assert trimmed == clean | {400: prose(400, 100), 401: prose(401, 100)}
    assert mixed.items() < trimmed.items()
    num_sampled_words = sum(len(words(row.text)) for row in outputs[3])
    assert num_sampled_words == pytest.approx(
        1.5 * sum(len(words(text)) for text in trimmed.values()), abs=180
    )
    tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path(SENTENCEPIECE_MODEL)
    )
    assert Counter(row.doc_id for row in outputs[4]) == Counter(
        row.doc_id for row in outputs[3]
    )
    assert all(
        row.ids == tokenizer.encode(mixed[row.doc_id]) and row.n_tokens == len(row.ids)
        for row in outputs[4]
    )


@pytest.mark.parametrize(
    ("at", "rows"), list(enumerate([6, 16, 15, range(17, 35), 17]))
)
def test_each_stage_handles_edge_case_rows(spark, corpus, at, rows):
    docs_df = with_clashing_columns(
        documents(spark, [(*row, None, None) for row in make_edge_case_rows()])
    )
    result = corpus_pipeline.STAGES[at][1](spark, docs_df, corpus).collect()
    assert len(result) in (rows if isinstance(rows, range) else [rows])


def test_run_leaves_only_final_output_in_scratch_dir(spark, sample_dir):
    scratch_dir = Path(new_scratch_path(spark)).parent
    paths_before = set(scratch_dir.iterdir())
    result_df = corpus_pipeline.run(spark, sample_dir)
    assert len(set(scratch_dir.iterdir()) - paths_before) == 1
    assert set(
        Counter(
            row.doc_id for row in result_df.filter("n_tokens > 0").collect()
        ).values()
    ) == {1, 2}


def test_empty_corpus_returns_no_rows(spark, corpus):
    assert corpus_pipeline.run(spark, corpus).isEmpty()
