"""Helpers for applying Python functions to a DataFrame in size-bounded Arrow batches."""

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import islice, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Sized so that the arrays built from one slice of text roughly fit in the CPU cache.
SLICE_BYTES = 256 << 10
_OUTPUT_BATCH_ROWS = 256
_BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Any]


@contextmanager
def limit_arrow_batch_bytes(spark: SparkSession, max_bytes: int) -> Iterator[None]:
    """Limit Arrow batches sent to Python to about ``max_bytes`` for jobs run in this context.

    The executor and its Python worker hold several off-heap copies of each batch.
    """
    previous_limit = spark.conf.get(_BATCH_BYTES_OPTION)
    spark.conf.set(_BATCH_BYTES_OPTION, max_bytes)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_OPTION, previous_limit)


def release_memory() -> None:
    """Release unused Arrow pool memory, which a worker would otherwise retain across jobs."""
    pa.default_memory_pool().release_unused()


def iter_text_slices(
    column: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, list[str]]]:
    """Yield (row slice, texts) chunks of about ``max_bytes``, exceeding it by at most one text."""
    binary = column.cast(pa.large_binary()).fill_null(b"")
    # Add a per-row overhead, since even short texts need memory for their results.
    sizes = pc.binary_length(binary).to_numpy() + 64
    slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(binary)]
    ):
        row_slice = slice(int(start), int(end))
        yield row_slice, [
            text.decode(errors="replace") for text in binary[row_slice].to_pylist()
        ]
    release_memory()


def map_texts(
    docs: DataFrame,
    func: Callable[[list[str]], Columns],
    schema: str,
    keep: Sequence[str] = ("doc_id",),
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns plus those ``func`` computes from the texts, without a shuffle.

    ``func`` returns one value per text in each column, unless it also returns a ``row`` column
    that maps each output row to the index of its input text.
    """
    added_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_schema(added_schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"], max_bytes):
                columns = func(texts)
                result = batch[row_slice].select(keep)
                if "row" in columns:
                    result = result.take(pa.array(columns["row"], pa.int64()))
                for field in arrow_fields:
                    result = result.append_column(
                        field, pa.array(columns[field.name], field.type)
                    )
                yield result

    input_df = docs.select(*keep, F.col("text").cast("string").alias("text"))
    return input_df.mapInArrow(
        process_partition, StructType([*input_df.schema.fields[:-1], *added_schema])
    )


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[Any]], Iterable[tuple]],
    schema: str | StructType,
) -> DataFrame:
    """Stream each partition as named tuples through ``func``, which yields the output rows.

    Array columns are passed as NumPy arrays.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    column_names = df.columns
    arrow_schema = to_arrow_schema(schema)

    def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        row_type = namedtuple("Row", column_names, rename=True)
        for batch in batches:
            for start in range(0, len(batch), _OUTPUT_BATCH_ROWS):
                chunk = batch.slice(start, _OUTPUT_BATCH_ROWS)
                yield from map(row_type, *map(_column_to_list, chunk.columns))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter(func(iter_rows(batches)))
        while chunk := list(islice(results, _OUTPUT_BATCH_ROWS)):
            yield pa.record_batch(list(zip(*chunk, strict=True)), schema=arrow_schema)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def _column_to_list(column: pa.Array) -> list:
    if pa.types.is_list(column.type) or pa.types.is_large_list(column.type):
        offsets = column.offsets.to_numpy()
        return np.split(
            column.flatten().to_numpy(zero_copy_only=False), offsets[1:-1] - offsets[0]
        )
    return column.to_pylist()


def build_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and the size of each list."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )
