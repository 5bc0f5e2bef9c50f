"""Test that CLI jobs can be chained through Parquet directories."""

import pyarrow as pa
import pyarrow.parquet as pq

from railtempo.llm.__main__ import main
from railtempo.llm.queries import SENTENCEPIECE_MODEL, WORD_TOKENIZER
from railtempo.llm.token_files import read_token_files
from railtempo.llm.vocabularies import get_tokenizer_path


def test_pipeline_converts_pages_to_token_files(spark, tmp_path):
    def run_job(job, source, *options):
        main(
            [
                job,
                "--input",
                str(tmp_path / source),
                "--output",
                str(tmp_path / job),
                *options,
            ],
            spark,
        )

    html = [
        "<nav>Home</nav><p>trains run, read all about it",
        "<p>read all about it <p>ships sail",
    ]
    pq.write_table(pa.table({"doc_id": [1, 2], "html": html}), tmp_path / "pages")
    run_job("extract", "pages")
    run_job("cut-repeats", "extract", "--window-words", "4")
    run_job(
        "count", "cut-repeats", "--ranks", get_tokenizer_path("byte_bpe_50k.tiktoken")
    )
    run_job("encode", "cut-repeats", "--model", get_tokenizer_path(SENTENCEPIECE_MODEL))
    run_job("pack", "cut-repeats", "--tokenizer", get_tokenizer_path(WORD_TOKENIZER))

    assert pq.read_table(tmp_path / "count").sort_by("doc_id")["text"].to_pylist() == [
        "trains run,",
        "ships sail",
    ]
    assert all(pq.read_table(tmp_path / "encode")["ids"].to_pylist())
    assert sorted(
        read_token_files(spark, str(tmp_path / "pack")).drop("ids").collect()
    ) == [(1, 0), (2, 4)]
