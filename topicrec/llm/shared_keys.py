"""Find the keys shared by multiple members when the vast majority of keys are unique.

Counting the keys and joining the counts back would shuffle every key twice; this takes one full
shuffle. Each task ranks its members per key and assigns one salt per pair. Rows with salt 0 from
all tasks land in the same partition and determine whether the key is shared, while a higher salt
already implies that it is. This avoids skew, even for a key held by a third of all members.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicrec.llm.characters import concat_ranges

_KEYS_PER_BATCH = 1 << 19


def find_shared_key_members(materialized_df: DataFrame) -> DataFrame:
    """Return bucket, member and place for each of a row's ``keys`` shared with another ``member``.

    Keys and members are non-null 64-bit integers; ``place`` is the key's first index in its array.
    Rows for the same member must have the same keys and are deduplicated. The input must be read
    directly from a materialized table, so that a retried task assigns the same salts.
    """
    schema = "bucket bigint, member bigint, place int, salt int"
    entries = materialized_df.select("member", "keys").mapInArrow(
        _explode_and_salt_keys, schema
    )
    window = Window.partitionBy("bucket", "salt").orderBy("member")
    prev_id = F.lag("member").over(window)
    next_id = F.lead("member").over(window)
    is_shared = (
        (F.col("salt") > 0)
        | (prev_id != F.col("member"))
        | (next_id != F.col("member"))
    )
    return (
        entries.withColumn("shared", is_shared)
        .where("shared")
        .drop("shared", "salt")
        .distinct()
    )


def _explode_and_salt_keys(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for table in _coalesce_batches(batches):
        sizes = pc.list_value_length(table["keys"]).to_numpy()
        keys = pc.list_flatten(table["keys"]).to_numpy()
        members = np.repeat(table["member"].to_numpy(), sizes)
        order = np.lexsort((members, keys))
        order = order[
            _differs_from_previous(keys[order]) | _differs_from_previous(members[order])
        ]
        rank = np.arange(len(order)) - keys[order].searchsorted(keys[order])
        columns = {
            "bucket": keys[order],
            "member": members[order],
            "place": concat_ranges(np.zeros_like(sizes), sizes)[order].astype(np.int32),
            "salt": (rank // 2).astype(np.int32),
        }
        yield pa.record_batch(columns)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_keys = [], 0
    for batch in batches:
        buffer.append(batch)
        n_keys += len(batch["keys"].flatten())
        if n_keys >= _KEYS_PER_BATCH:
            yield pa.Table.from_batches(buffer)
            buffer, n_keys = [], 0
    if n_keys:
        yield pa.Table.from_batches(buffer)


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])
