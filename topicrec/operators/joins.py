"""Join helpers for skewed data, where one user, book or term has a large share of the rows."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from topicrec.session import get_broadcast_threshold, task_slots
from topicrec.sources.files import get_size_in_bytes


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split hot keys on the left.

    Spark splits a skewed join only if both sides come directly from a shuffle and no downstream
    step reuses the join's partitioning. An aggregation on the same key, before or after the join,
    prevents this. Adding the key's hash to the join keys gives the join its own partitioning.
    Spark still broadcasts the right side when runtime statistics show that it is small.
    """
    keys = [on] if isinstance(on, str) else list(on)
    joined = _with_key_hash(left, keys).join(
        _with_key_hash(right, keys), [*keys, "_hash"], how
    )
    return joined.drop("_hash")


def _with_key_hash(df: DataFrame, keys: list[str]) -> DataFrame:
    # Equal integers of different widths match in a join, so they must hash to the same value.
    types = {field.name: field.dataType for field in df.schema}
    widened_keys = [
        F.col(k).cast("bigint") if isinstance(types[k], IntegralType) else k
        for k in keys
    ]
    return df.withColumn("_hash", F.hash(*widened_keys))


def can_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` reads folders whose total size is within the broadcast threshold."""
    spark = df.sparkSession
    folders = {path.rpartition("/")[0] for path in df.inputFiles()}
    total_bytes = sum(get_size_in_bytes(spark, unquote(folder)) for folder in folders)
    return bool(folders) and total_bytes <= get_broadcast_threshold(spark)


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a step that multiplies the row count or is expensive per row.

    Spark coalesces partitions by input size, which would leave such a step with too few tasks.
    This uses the configured number of shuffle partitions, and at least one per task slot.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(shuffle_partitions, task_slots(df.sparkSession)), *keys)
