"""Tests that token files round-trip tokenizer output and support zero-copy random access to sequences."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from railtempo.llm.queries import WORD_TOKENIZER, stored_token_ids
from railtempo.llm.token_files import (
    SEQUENCES_PER_BATCH,
    TokenFile,
    read_manifest,
    read_token_files,
    write_token_files,
)
from railtempo.llm.vocabularies import get_tokenizer_path
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support.compare import assert_rows_equal


def reference_token_ids(name, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def test_sample_is_stored_in_doc_id_order(spark, sample_dir):
    rows = sorted(read_sample_rows(sample_dir), key=lambda row: row["doc_id"])
    id_lists = reference_token_ids(WORD_TOKENIZER, [row["text"] for row in rows])
    offsets = accumulate(map(len, id_lists), initial=0)
    expected = [
        (r["doc_id"], offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for r, offset, ids in zip(rows, offsets, id_lists)
    ]
    assert_rows_equal(stored_token_ids(spark, sample_dir), expected)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_by_document_and_by_sequence(spark, tmp_path, name):
    rows = make_edge_case_rows()
    output_dir = tmp_path / "token files"
    docs_df = with_clashing_columns(documents(spark, rows))
    write_token_files(
        docs_df, str(output_dir), get_tokenizer_path(name), 2, sequence_length=16
    )
    # Simulate a partial file left behind by a task attempt on a lost executor.
    (output_dir / "tokens-000000-lost.arrow").write_bytes(b"ARROW1")

    stored_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    id_lists = reference_token_ids(name, [text for _, text in rows])
    assert_rows_equal(
        [(row.doc_id, row.ids) for row in stored_rows],
        [(doc_id, ids) for (doc_id, _), ids in zip(rows, id_lists)],
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(n for n, _ in rows if n is not None),
    ]
    assert [row.start for row in stored_rows] == list(
        accumulate((len(row.ids) for row in stored_rows[:-1]), initial=0)
    )

    manifest = read_manifest(spark, str(output_dir)).orderBy("part").collect()
    files = [TokenFile((output_dir / row.file).as_uri()) for row in manifest]
    token_stream = []
    assert [len(file) for file in files] == [row.n_sequences for row in manifest]
    assert max(map(len, files)) > SEQUENCES_PER_BATCH
    baseline_bytes = pa.total_allocated_bytes()
    for sequence, mask in (file[i] for file in files for i in range(len(file))):
        assert len(sequence) == len(mask) == 16 and not sequence.flags.owndata
        assert pa.total_allocated_bytes() <= baseline_bytes
        token_stream += sequence[: mask.true_count].tolist()
    assert token_stream == [token for row in stored_rows for token in row.ids]


def test_empty_input_writes_empty_manifest_that_cannot_be_overwritten(spark, tmp_path):
    args = documents(spark, []), str(tmp_path), get_tokenizer_path(WORD_TOKENIZER), 2
    write_token_files(*args)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(*args)
