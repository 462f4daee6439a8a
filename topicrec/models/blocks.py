"""A sparse matrix partitioned into cached blocks for iterative algorithms.

Joining the matrix with a model's vectors row by row would shuffle the whole matrix in every
iteration. Instead, it is shuffled once into cached blocks of bounded size. Each iteration shuffles
only messages of vectors, sending each vector once per block that needs it, and cogroups them with
the blocks. No vector is collected or broadcast.
"""

import gc
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from topicrec.models.arrays import matrix_to_column, column_to_matrix
from topicrec.session import shuffle_cleanup_scope, task_slots

# Blocks with fewer entries do not justify the overhead of a separate task.
_MIN_BLOCK_ENTRIES = 25_000
# Blocks may exceed their size limit by this factor to avoid an extra wave of tasks.
_BLOCK_SIZE_TOLERANCE = 1.25

_ARRAY_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "name": pa.string(),
        "dtype": pa.string(),
        "data": pa.binary(),
    }
)
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "sender": pa.int32(),
        "kind": pa.string(),
        "ids": pa.binary(),
        "values": pa.binary(),
    }
)
ARRAY_SCHEMA = from_arrow_schema(_ARRAY_ARROW_SCHEMA)
MESSAGE_SCHEMA = from_arrow_schema(_MESSAGE_ARROW_SCHEMA)


class Message(NamedTuple):
    """A payload sent from ``sender`` to ``block``, with one row of ``values`` per id in ``ids``."""

    block: int
    sender: int
    kind: str
    ids: np.ndarray
    values: np.ndarray


Arrays = dict[str, np.ndarray]
# A block's incoming messages by kind, sorted by sender so that sums are deterministic.
Inbox = defaultdict[str, list[Message]]
Step = Callable[[int, Arrays, Inbox], Iterable[Message]]


class PartitionPlan(NamedTuple):
    """How to partition a matrix. Rows or columns with more than ``hot_above`` entries are split."""

    n_blocks: int
    hot_above: int


def plan_partitions(spark: SparkSession, n_entries: int, limit: int) -> PartitionPlan:
    """Plan blocks of up to roughly ``limit`` entries, one per task slot if there is enough data.

    Always plans at least two blocks, so small test runs follow the same code path as large ones.
    If blocks outnumber slots, they fill whole task waves, since a stage waits for its last block.
    """
    per_slot = ceil(n_entries / task_slots(spark))
    per_block = min(limit, max(_MIN_BLOCK_ENTRIES, per_slot))
    if _MIN_BLOCK_ENTRIES <= limit < per_slot:
        per_block = ceil(per_slot / ceil(per_slot / (limit * _BLOCK_SIZE_TOLERANCE)))
    return PartitionPlan(
        n_blocks=max(2, ceil(n_entries / per_block)), hot_above=per_block // 2
    )


def stack_values(messages: Sequence[Message]) -> np.ndarray:
    """Concatenate the messages' values in order."""
    return np.concatenate([message.values for message in messages])


def distinct_ids(messages: Sequence[Message]) -> np.ndarray:
    """Return the messages' distinct ids in ascending order."""
    # Each message is already sorted, so a stable sort only has to merge the runs.
    ids = np.sort(np.concatenate([message.ids for message in messages]), kind="stable")
    return ids[np.append(True, ids[1:] != ids[:-1])]


def sum_by_id(messages: Sequence[Message]) -> tuple[np.ndarray, np.ndarray]:
    """Return the messages' distinct ids in ascending order and the summed values for each id."""
    ids = distinct_ids(messages)
    sums = np.zeros((len(ids), messages[0].values.shape[1]))
    for message in messages:
        sums[np.searchsorted(ids, message.ids)] += message.values
    return ids, sums


def route_messages(
    receivers: np.ndarray, sender: int, kind: str, ids: np.ndarray, values: np.ndarray
) -> Iterator[Message]:
    """Split rows into one message per destination block. Rows must be sorted by ``receivers``."""
    blocks, starts, sizes = np.unique(receivers, return_index=True, return_counts=True)
    for block, start, end in zip(blocks, starts, starts + sizes, strict=True):
        yield Message(int(block), sender, kind, ids[start:end], values[start:end])


def _deserialize_message(
    block: int, sender: int, kind: str, ids: bytes, values: bytes
) -> Message:
    ids = np.frombuffer(ids, np.int64)
    return Message(
        block,
        sender,
        kind,
        ids,
        np.frombuffer(values, np.float64).reshape(len(ids), -1),
    )


def _spare_worker_the_sweep() -> None:
    """Exempt loaded modules from the worker's GC between tasks, which takes longer than a step."""
    if not gc.get_freeze_count():
        gc.freeze()


def _iter_buffers(column: pa.ChunkedArray) -> Iterator[memoryview]:
    """Yield zero-copy views of a binary column's values. Arrow scalars would copy them."""
    offset_dtype = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    for chunk in filter(len, column.chunks):
        _, offset_buffer, data = chunk.buffers()
        offsets = np.frombuffer(
            offset_buffer, offset_dtype, chunk.offset + len(chunk) + 1
        )[chunk.offset :]
        yield from (
            memoryview(data or b"")[start:end] for start, end in pairwise(offsets)
        )


def _to_binary_array(array: np.ndarray) -> pa.Array:
    """Wrap a NumPy array's buffer in a single-element Arrow binary array without copying it."""
    data = pa.py_buffer(np.ascontiguousarray(array))
    offsets = pa.py_buffer(np.array([0, data.size], np.int32))
    return pa.Array.from_buffers(pa.binary(), 1, [None, offsets, data])


def _deserialize_arrays(table: pa.Table) -> Arrays:
    views = map(np.frombuffer, _iter_buffers(table["data"]), table["dtype"].to_pylist())
    aligned = (np.require(view, requirements="A") for view in views)
    return dict(zip(table["name"].to_pylist(), aligned, strict=True))


def _deserialize_inbox(table: pa.Table) -> Inbox:
    _spare_worker_the_sweep()
    headers = (table[name].to_pylist() for name in ("block", "sender", "kind"))
    messages = map(
        _deserialize_message,
        *headers,
        _iter_buffers(table["ids"]),
        _iter_buffers(table["values"]),
    )
    inbox = defaultdict(list)
    for message in sorted(messages, key=lambda message: message.sender):
        inbox[message.kind].append(message)
    return inbox


def _serialize_messages(messages: Iterable[Message]) -> pa.Table:
    batches = []
    for block, sender, kind, ids, values in messages:
        payload = _to_binary_array(np.asarray(ids, np.int64)), _to_binary_array(
            np.asarray(values, np.float64)
        )
        batches.append(
            pa.record_batch(
                [[block], [sender], [kind], *payload], schema=_MESSAGE_ARROW_SCHEMA
            )
        )
    return (
        pa.Table.from_batches(batches)
        if batches
        else _MESSAGE_ARROW_SCHEMA.empty_table()
    )


def collect_message_sums(messages: DataFrame, kind: str) -> list[list[float]]:
    """Collect messages of ``kind`` and return per-id sums in id order. For small payloads only."""
    collected = [
        _deserialize_message(*row)
        for row in messages.where(messages["kind"] == kind).collect()
    ]
    return sum_by_id(collected)[1].tolist() if collected else []


def write_packed(rows: DataFrame, path: str) -> None:
    """Write blocks or messages to Parquet, without dictionary encoding as values never repeat."""
    with shuffle_cleanup_scope(rows.sparkSession):
        rows.write.option("parquet.enable.dictionary", "false").parquet(path)


def _downcast_batch(batch: pa.RecordBatch) -> pa.Table:
    """Copy the batch, downcasting each integer column to the smallest type that fits."""
    columns = []
    for column in batch.columns:
        if pa.types.is_integer(column.type):
            low, high = (bound or 0 for bound in pc.min_max(column).as_py().values())
            column = column.cast(
                pa.from_numpy_dtype(np.min_scalar_type(min(low, -1 - high)))
            )
        # Copy the column, since a shared buffer would keep the whole batch in memory.
        columns.append(pa.concat_arrays([column]))
    return pa.table(columns, batch.schema.names)


def write_blocks(
    entries: DataFrame,
    pack_fn: Callable[[pa.Table], Arrays],
    partitions: int,
    path: str,
    **derived_columns: Column,
) -> None:
    """Pack the entries of each ``block`` into named flat arrays with ``pack_fn`` and write them.

    ``derived_columns`` are added to the entries after the shuffle.
    """

    def pack_block(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        arrays = pack_fn(
            pa.concat_tables(
                map(_downcast_batch, batches), promote_options="permissive"
            )
        )
        pa.default_memory_pool().release_unused()
        # Emit the widest dtypes first so every array is aligned when read from a contiguous buffer.
        for name, data in sorted(arrays.items(), key=lambda item: -item[1].itemsize):
            headers = [key[0].as_py()], [name], [data.dtype.str]
            yield pa.record_batch(
                [*headers, _to_binary_array(data)], schema=_ARRAY_ARROW_SCHEMA
            )

    grouped = (
        entries.repartitionById(partitions, "block")
        .withColumns(derived_columns)
        .groupBy("block")
    )
    write_packed(grouped.applyInArrow(pack_block, ARRAY_SCHEMA), path)


class Blocks:
    """Cached blocks. Each method is one lazy Spark stage, so a fit can chain many in one job."""

    def __init__(self, arrays: DataFrame, partitions: int) -> None:
        self._arrays = arrays
        self._partitions = partitions

    def _by_block(self, rows: DataFrame) -> GroupedData:
        return rows.repartitionById(self._partitions, "block").groupBy("block")

    def step(self, messages: DataFrame | None, step_fn: Step) -> DataFrame:
        """Call ``step_fn`` with each block's id, arrays and inbox; return the outgoing messages."""

        def apply_step(
            key: tuple[pa.Scalar], array_table: pa.Table, incoming: pa.Table
        ) -> pa.Table:
            return _serialize_messages(
                step_fn(
                    key[0].as_py(),
                    _deserialize_arrays(array_table),
                    _deserialize_inbox(incoming),
                )
            )

        if messages is None:
            messages = self._arrays.sparkSession.createDataFrame(
                _MESSAGE_ARROW_SCHEMA.empty_table()
            )
        cogrouped = self._arrays.groupBy("block").cogroup(self._by_block(messages))
        return cogrouped.applyInArrow(apply_step, MESSAGE_SCHEMA)

    def relay(
        self, messages: DataFrame, step_fn: Callable[[Inbox], Iterable[Message]]
    ) -> DataFrame:
        """Like ``step``, but call ``step_fn`` with only the inbox."""
        return self._by_block(messages).applyInArrow(
            lambda incoming: _serialize_messages(step_fn(_deserialize_inbox(incoming))),
            MESSAGE_SCHEMA,
        )

    def wrap(self, vectors: DataFrame, kind: str) -> DataFrame:
        """Pack rows of ``block``, ``id`` and ``values`` into one message per block, sorted by id."""

        def pack_message(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
            block, rows = key[0].as_py(), rows.sort_by("id")
            return _serialize_messages(
                [
                    Message(
                        block, block, kind, rows["id"], column_to_matrix(rows["values"])
                    )
                ]
            )

        return self._by_block(vectors).applyInArrow(pack_message, MESSAGE_SCHEMA)

    def unwrap(self, messages: DataFrame, kinds: Sequence[str]) -> DataFrame:
        """Unpack messages into rows of ``block``, ``kind``, ``id`` and ``values``, summed per id."""

        def unpack_messages(key: tuple[pa.Scalar], incoming: pa.Table) -> pa.Table:
            tables = []
            for kind, kind_messages in _deserialize_inbox(incoming).items():
                ids, sums = sum_by_id(kind_messages)
                headers = {
                    "block": pa.repeat(key[0], len(ids)),
                    "kind": pa.repeat(kind, len(ids)),
                }
                tables.append(
                    pa.table({**headers, "id": ids, "values": matrix_to_column(sums)})
                )
            return pa.concat_tables(tables)

        return self._by_block(
            messages.where(messages["kind"].isin(*kinds))
        ).applyInArrow(
            unpack_messages, "block int, kind string, id bigint, values array<double>"
        )


@contextmanager
def cached_blocks(spark: SparkSession, path: str, partitions: int) -> Iterator[Blocks]:
    """Load blocks and cache them on the executors. Lost partitions are reread from storage."""
    blocks_df = spark.read.schema(ARRAY_SCHEMA).parquet(path)
    arrays = (
        blocks_df.repartitionById(partitions, "block")
        .sortWithinPartitions("block")
        .persist()
    )
    try:
        # Spark only knows a cache's partitioning once it is materialized.
        arrays.write.format("noop").mode("append").save()
        yield Blocks(arrays, partitions)
    finally:
        arrays.unpersist()
