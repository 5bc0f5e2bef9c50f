"""Read and write token IDs as Arrow IPC files that a training job can memory-map.

Token IDs are concatenated in `doc_id` order and packed into fixed-length sequences. Each row of a file is one
sequence, with these columns:

- `input_ids`: a fixed-size list of uint16, or uint32 if the vocabulary requires it;
- `attention_mask`: a fixed-size list of booleans, false for the padding in a file's last sequence;
- `documents`: the `doc_id`, `offset` and `n_tokens` of each document that starts in the sequence.

Every record batch except a file's last has the same row count, so the footer gives random access to any sequence.
A `manifest` Parquet table in the same folder lists the files in order. Each task attempt writes a unique file
and only files in the manifest are read, so losing an executor cannot corrupt the output.
"""

import os
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from railtempo.llm.batches import to_list_array, lengths_to_offsets, pieces
from railtempo.llm.vocabularies import SegmentEncoder, cache_per_worker
from railtempo.llm.words import sanitize_text
from railtempo.operators.joins import get_shuffle_partitions
from railtempo.operators.ordered import with_running_aggregates, running_sum
from railtempo.storage.files import HadoopFileSystem

SEQUENCES_PER_BATCH = 256

_DOCUMENT_TYPE = pa.struct(
    {"doc_id": pa.int64(), "offset": pa.int32(), "n_tokens": pa.int64()}
)
_SEGMENTS_PER_CALL = 256
_CHUNK_BYTES = 4 << 20
_PROBE_TEXT = (
    "It's late, Mr. Ünal.\nPlatform  12:\n\n  (closed) ... don't run,\tplease. "
)


class _HuggingFaceEncoder:
    """Encodes text with the `tokenizers` library, calling it only for uncached segments."""

    def __init__(self, tokenizer_bytes: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.greatest_id = max(self._tokenizer.get_vocab().values())
        self.encode = SegmentEncoder(self._encode_segments).encode
        if (
            self.encode(pa.array([_PROBE_TEXT]))[0].as_py()
            != self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError(
                "the tokenizer must encode words independently of each other"
            )

    def _encode_segments(self, segments: list[str]) -> pa.ListArray:
        ids, counts = [], []
        for start in range(0, len(segments), _SEGMENTS_PER_CALL):
            chunk = segments[start : start + _SEGMENTS_PER_CALL]
            encoding = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(chunk))
            )
        return to_list_array(
            np.concatenate(ids), lengths_to_offsets(np.concatenate(counts))
        )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class _SequenceWriter:
    """Packs token IDs into fixed-length sequences, buffering less than one record batch between calls."""

    def __init__(self, sink: pa.NativeFile, length: int, id_dtype: type, eos_id: int):
        self._length, self._end_id = length, eos_id
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(id_dtype), length),
                "attention_mask": pa.list_(pa.bool_(), length),
                "documents": pa.list_(_DOCUMENT_TYPE),
            }
        )
        self._file = pa.ipc.new_file(sink, self._schema)
        self._ids = np.empty(0, id_dtype)
        self._doc_ids = pa.array([], pa.int64())
        self._starts = np.empty(0, np.int64)
        self._sizes = np.empty(0, np.int64)
        self.n_documents = self.n_tokens = self.n_sequences = 0

    def add(self, doc_ids: pa.Array, ids: pa.ListArray) -> None:
        counts = ids.value_lengths().to_numpy()
        ids_with_eos = np.insert(
            ids.flatten().to_numpy().astype(self._ids.dtype),
            counts.cumsum(),
            self._end_id,
        )
        self._starts = np.append(
            self._starts, len(self._ids) + lengths_to_offsets(counts + 1)[:-1]
        )
        self._sizes = np.append(self._sizes, counts + 1)
        self._ids, self._doc_ids = np.append(self._ids, ids_with_eos), pa.concat_arrays(
            [self._doc_ids, doc_ids]
        )
        self.n_documents += len(doc_ids)
        while len(self._ids) >= (
            tokens_per_batch := SEQUENCES_PER_BATCH * self._length
        ):
            self._write(tokens_per_batch)

    def close(self) -> None:
        if len(self._ids):
            self._write(len(self._ids))
        self._file.close()

    def _write(self, n_tokens: int) -> None:
        ids = np.pad(
            self._ids[:n_tokens],
            (0, -n_tokens % self._length),
            constant_values=self._end_id,
        )
        n_started_docs = np.searchsorted(self._starts, n_tokens)
        sequence_indices, offsets = np.divmod(
            self._starts[:n_started_docs], self._length
        )
        n_sequences = len(ids) // self._length
        fields = [
            self._doc_ids[:n_started_docs],
            offsets.astype(np.int32),
            self._sizes[:n_started_docs],
        ]
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(ids), self._length),
            pa.FixedSizeListArray.from_arrays(
                pa.array(np.arange(len(ids)) < n_tokens), self._length
            ),
            to_list_array(
                pa.StructArray.from_arrays(fields, type=_DOCUMENT_TYPE),
                np.searchsorted(sequence_indices, range(n_sequences + 1)),
            ),
        ]
        self._file.write_batch(pa.record_batch(columns, schema=self._schema))
        self._ids, self._doc_ids = self._ids[n_tokens:], self._doc_ids[n_started_docs:]
        self._starts, self._sizes = (
            self._starts[n_started_docs:] - n_tokens,
            self._sizes[n_started_docs:],
        )
        self.n_tokens += n_tokens
        self.n_sequences += n_sequences


class TokenFile:
    """Random-access reader for one file's sequences. Local files are memory-mapped for zero-copy access to token IDs."""

    def __init__(self, uri: str):
        filesystem, path = _resolve_filesystem(uri)
        source = (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        )
        self._file = pa.ipc.open_file(source)

    def __len__(self) -> int:
        last_batch_index = self._file.num_record_batches - 1
        return (
            last_batch_index * SEQUENCES_PER_BATCH
            + self._file.get_batch(last_batch_index).num_rows
        )

    def __getitem__(self, sequence: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token IDs and attention mask of a sequence."""
        batch_index, row_index = divmod(sequence, SEQUENCES_PER_BATCH)
        if not 0 <= batch_index < self._file.num_record_batches:
            raise IndexError(sequence)
        batch = self._file.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )

    def documents(self, token_offset: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield batches of documents (`doc_id`, `start`, `ids`) reassembled from the sequences, without padding."""
        ids = np.empty(0, np.int32)
        pending_docs = pa.array([], _DOCUMENT_TYPE)
        for batch in map(self._file.get_batch, range(self._file.num_record_batches)):
            unpadded_ids = (
                batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
            )
            ids = np.append(ids, unpadded_ids.to_numpy().astype(np.int32))
            pending_docs = pa.concat_arrays(
                [pending_docs, batch["documents"].flatten()]
            )
            offsets = lengths_to_offsets(pending_docs.field("n_tokens").to_numpy())
            offsets = offsets[offsets <= len(ids)]
            n_complete_docs = len(offsets) - 1
            n_consumed = offsets[-1]
            columns = [
                pending_docs.field("doc_id")[:n_complete_docs],
                token_offset + offsets[:-1],
                to_list_array(ids[:n_consumed], offsets),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "ids"])
            ids = ids[n_consumed:]
            pending_docs = pending_docs[n_complete_docs:]
            token_offset = token_offset + n_consumed


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    sequence_length: int = 2048,
) -> None:
    """Encode each full `text` without special tokens, append `eos_id`, and write one file per non-empty partition.

    `folder` must be accessible to Arrow on every executor and must not already contain a manifest. Null or empty
    text is encoded as just `eos_id`. Every row is written, including duplicates. Rows are sorted by `doc_id`, nulls
    first, with the text hash as a tiebreaker. Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    hadoop_fs = HadoopFileSystem(documents.sparkSession, folder)
    if hadoop_fs.exists(f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    uri = hadoop_fs.uri(folder)
    get_encoder = cache_per_worker(spark, tokenizer_path, _HuggingFaceEncoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        filename = f"tokens-{partition_id:06}-{uuid.uuid4().hex}.arrow"
        filesystem, path = _resolve_filesystem(uri)
        filesystem.create_dir(path)
        id_dtype = (
            np.uint16 if max(get_encoder().greatest_id, eos_id) < 1 << 16 else np.uint32
        )
        with filesystem.open_output_stream(f"{path}/{filename}") as sink:
            writer = _SequenceWriter(sink, sequence_length, id_dtype, eos_id)
            for batch in chain([first_batch], batches):
                for row_slice in pieces(batch["text"], _CHUNK_BYTES):
                    writer.add(
                        batch["doc_id"][row_slice],
                        get_encoder().encode(batch["text"][row_slice]),
                    )
            writer.close()
        counts = {
            "n_documents": writer.n_documents,
            "n_tokens": writer.n_tokens,
            "n_sequences": writer.n_sequences,
        }
        yield pa.RecordBatch.from_pylist(
            [{"part": partition_id, "file": filename, **counts}]
        )

    texts = documents.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie")
    )
    sort_columns = ["doc_id", "tie"]
    sorted_texts = texts.repartitionByRange(
        get_shuffle_partitions(spark), *sort_columns
    ).sortWithinPartitions(*sort_columns)
    file_stats = sorted_texts.select(
        "doc_id", sanitize_text("text").alias("text")
    ).mapInArrow(
        write_partition,
        "part long, file string, n_documents long, n_tokens long, n_sequences long",
    )
    offset_aggregates = {
        "first_token": running_sum(F.col("n_tokens")),
        "first_sequence": running_sum(F.col("n_sequences")),
    }
    with_running_aggregates(file_stats, [], ["part"], offset_aggregates).write.parquet(
        f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per `file` with its `part` number, counts, and global `first_token` and `first_sequence` offsets."""
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's `doc_id`, `ids` (including the EOS token) and `start` (its global token offset)."""
    uri = HadoopFileSystem(spark, folder).uri(folder)

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from TokenFile(f"{uri}/{entry['file']}").documents(
                entry["first_token"]
            )

    manifest = (
        read_manifest(spark, folder)
        .select("file", "first_token")
        .repartition(get_shuffle_partitions(spark))
    )
    return manifest.mapInArrow(read_files, "doc_id long, start long, ids array<int>")
