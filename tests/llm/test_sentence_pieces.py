"""Tests that the backtracking tokenizer encodes and decodes exactly like the sentencepiece library."""

from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from railtempo.llm import vocabularies
from railtempo.llm.queries import SENTENCEPIECE_MODEL, piece_round_trip
from railtempo.llm.sentence_pieces import (
    SentencePieceModel,
    decode_pieces,
    encode_pieces,
)
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support.compare import assert_rows_equal

MODEL_FILE = vocabularies.get_tokenizer_path(SENTENCEPIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_FILE)
PIECES = st.integers(259, 31_999).map(REFERENCE_TOKENIZER.id_to_piece)
RUNS = st.builds(
    str.__mul__,
    st.sampled_from([" ", "-", "=", "a", ".", "ab", "\n", "\r", "▁"]),
    st.integers(1, 70),
)


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel(Path(MODEL_FILE).read_bytes())


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(PIECES | RUNS | st.text(max_size=5), max_size=8).map("".join),
        max_size=4,
    )
)
def test_encode_matches_reference_tokenizer(model, texts):
    assert model.encode(pa.array(texts, pa.string())).to_pylist() == [
        REFERENCE_TOKENIZER.encode(text) for text in texts
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.integers(0, 300) | st.sampled_from([0, 1, 35, 28_705, 31_999]),
            max_size=8,
        ),
        max_size=4,
    )
)
def test_decode_matches_reference_tokenizer(model, id_lists):
    assert model.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids) for ids in id_lists
    ]


def test_segment_cache_eviction_does_not_affect_encoding(model, monkeypatch):
    monkeypatch.setattr(vocabularies, "_MAX_REMEMBERED_BYTES", 2000)
    for text in (prose(seed % 3, 200) for seed in range(9)):
        assert model.encode(pa.array([text])).to_pylist() == [
            REFERENCE_TOKENIZER.encode(text)
        ]


def test_rejects_unsupported_model_type():
    model_proto = sentencepiece_model_pb2.ModelProto.FromString(
        Path(MODEL_FILE).read_bytes()
    )
    model_proto.trainer_spec.model_type = model_proto.trainer_spec.UNIGRAM
    with pytest.raises(ValueError, match="merge type"):
        SentencePieceModel(model_proto.SerializeToString())


def test_sample_digests_match_reference_tokenizer(spark, sample_dir):
    def compute_digests(ids):
        return [
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), REFERENCE_TOKENIZER.decode(ids))
        ]

    encoded = {
        row["doc_id"]: REFERENCE_TOKENIZER.encode(row["text"])
        for row in read_sample_rows(sample_dir)
    }
    assert_rows_equal(
        piece_round_trip(spark, sample_dir),
        [(n, len(ids), *compute_digests(ids)) for n, ids in encoded.items()],
    )


def test_edge_case_rows_round_trip(spark):
    encoded_df = encode_pieces(
        with_clashing_columns(documents(spark, make_edge_case_rows())), MODEL_FILE
    )
    result = decode_pieces(encoded_df, MODEL_FILE).collect()
    expected = [
        (n, REFERENCE_TOKENIZER.encode(text or ""), (text or "").replace("▁", " "))
        for n, text in make_edge_case_rows()
    ]
    assert_rows_equal([(row.doc_id, row.ids, row.decoded) for row in result], expected)
    assert_passed_through(result, "ids", "decoded")
    assert encode_pieces(documents(spark, []), MODEL_FILE, decode=True).isEmpty()


def test_out_of_vocabulary_ids_decode_as_unknown(spark):
    ids_df = spark.createDataFrame([(None,), ([None, -1, 1 << 40],)], "ids array<long>")
    assert_rows_equal(
        decode_pieces(ids_df, MODEL_FILE).select("decoded"),
        [("",), (REFERENCE_TOKENIZER.decode([0, 0, 0]),)],
    )
