"""Row numbering and top-n without shuffling a whole table or large group into one partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicrec.operators.joins import skew_join
from topicrec.sources.scratch import materialize

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 2**33


def add_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers in the given sort order as ``output_col``.

    Rows are range-partitioned, then sorted and numbered in parallel. Each partition's numbers are
    offset by the row count of the preceding partitions. Range bounds are sampled, so the partitions
    are materialized before they are counted. Only one count per partition is collected.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_place", F.monotonically_increasing_id() % _ROWS_PER_PARTITION),
        "numbered",
    )
    partition_sizes = dict(partitioned.groupBy("_range").count().collect())
    preceding_sizes = (
        partition_sizes.get(partition_id, 0)
        for partition_id in range(max(partition_sizes, default=0))
    )
    offsets = F.lit(list(accumulate(preceding_sizes, initial=start)))
    return partitioned.select(
        *df.columns, (offsets[F.col("_range")] + F.col("_place")).alias(output_col)
    )


def add_row_number_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Number each group's rows from 0. Unlike a window, this spreads a large group over tasks."""
    numbered = add_row_number(df, [*group_cols, *order_by], output_col)
    group_offsets = numbered.groupBy(*group_cols).agg(F.min(output_col).alias("_first"))
    return skew_join(numbered, group_offsets, group_cols).select(
        *df.columns, (F.col(output_col) - F.col("_first")).alias(output_col)
    )


def get_top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``rank``.

    Spark limits each group to ``n`` rows per task before the shuffle, so large groups are safe.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= n)


def rank_top_items(
    scores: DataFrame, n: int, group_cols: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Return each user's top ``n`` items by ``score``, breaking ties by lowest ``item_id``."""
    return get_top_n_per_group(scores, group_cols, [F.desc("score"), "item_id"], n)
