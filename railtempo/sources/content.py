"""Arrow helpers for applying Python functions to a binary `content` column."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

_BATCH_BYTES = 4 << 20


def inspect_content(
    inspect_fn: Callable[[bytes], tuple | dict], schema: StructType
) -> Column:
    """Apply `inspect_fn` to each row's `content` and return the result as a struct column matching `schema`."""
    arrow_type = to_arrow_type(schema)

    def inspect_batch(contents: pa.Array) -> pa.Array:
        return pa.array(
            [inspect_fn(content.as_py()) for content in contents], arrow_type
        )

    return F.arrow_udf(inspect_batch, schema)("content")


def explode_content(
    df: DataFrame, expand_fn: Callable[[bytes], Iterable[tuple]], schema: StructType
) -> DataFrame:
    """Explode `content` into the `schema` rows produced by `expand_fn`, passing through the other columns.

    Rows are emitted in batches of a few megabytes, so the expanded content is never held in memory all at once.
    """
    passthrough_schema = df.drop("content").schema
    passthrough_names = passthrough_schema.names
    arrow_type = to_arrow_type(schema)

    def build_output_batch(
        batch: pa.RecordBatch, source_indices: list[int], rows: list[tuple]
    ) -> pa.RecordBatch:
        columns = [
            *batch.select(passthrough_names).take(source_indices).columns,
            *pa.array(rows, arrow_type).flatten(),
        ]
        return pa.RecordBatch.from_arrays(
            columns, [*passthrough_names, *arrow_type.names]
        )

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indices, rows, buffered_bytes = [], [], 0
            for source_index, cell in enumerate(batch.column("content")):
                content = cell.as_py()
                buffered_bytes += len(content)
                for row in expand_fn(content):
                    source_indices.append(source_index)
                    rows.append(row)
                    buffered_bytes += sum(
                        len(value) for value in row if isinstance(value, bytes)
                    )
                    if buffered_bytes > _BATCH_BYTES:
                        yield build_output_batch(batch, source_indices, rows)
                        source_indices, rows, buffered_bytes = [], [], 0
            if rows:
                yield build_output_batch(batch, source_indices, rows)

    return df.mapInArrow(expand_batches, StructType([*passthrough_schema, *schema]))
