"""Joins and pairwise comparisons that handle skewed keys."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import attrgetter
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicrec.llm import bloom
from topicrec.llm.batches import map_rows
from topicrec.operators.joins import skew_join, repartition_for_parallelism
from topicrec.sources.files import get_size_in_bytes
from topicrec.sources.scratch import new_scratch_path, write_and_reload

BROADCAST_BYTES = 16 << 20
_TILE_KEYS = ("bucket", "first_chunk", "second_chunk")

# Takes a tile's rows and (i, j) pairs, each meaning that rows[i] must be compared with rows[j:].
Compare = Callable[[Sequence[Any], list[tuple[int, int]]], Iterable[tuple[int, int]]]


def materialize_lookup_table(df: DataFrame, label: str) -> DataFrame:
    """Materialize the right side of a join, adding a broadcast hint only if its files are small."""
    lookup, is_broadcastable = _materialize_and_check_size(df, label)
    return F.broadcast(lookup) if is_broadcastable else lookup


def join_with_prefilter(
    df: DataFrame, lookup_df: DataFrame, join_key: str, label: str
) -> DataFrame:
    """Inner-join wide rows, such as texts, to ``lookup_df``, whose join keys must be unique.

    If the lookup table is too large to broadcast, a Bloom filter on its keys drops most unmatched
    rows before the shuffle. All rows are shuffled only if the keys exceed the filter's capacity.
    """
    materialized, is_broadcastable = _materialize_and_check_size(lookup_df, label)
    if is_broadcastable:
        return df.join(F.broadcast(materialized), join_key)
    if materialized.count() <= bloom.CAPACITY:
        key_hash = F.xxhash64(
            F.col(join_key).cast(materialized.schema[join_key].dataType)
        )
        df = df.where(
            bloom.BloomFilter(materialized.select(key_hash)).may_hold(key_hash)
        )
    return skew_join(df, materialized, join_key)


def _materialize_and_check_size(df: DataFrame, label: str) -> tuple[DataFrame, bool]:
    path = new_scratch_path(df.sparkSession, label)
    return (
        write_and_reload(df, path),
        get_size_in_bytes(df.sparkSession, path) <= BROADCAST_BYTES,
    )


def cut_into_tiles(members: DataFrame, row_weight: Column) -> DataFrame:
    """Replicate the members of each ``bucket`` into tiles for pairwise comparison.

    Two members must be compared if at least one is ``active``. A bucket's active and inactive
    members are hashed into separate chunks whose ``row_weight`` sums to about 1, and each tile
    pairs an active chunk with any chunk. This bounds tile size regardless of bucket size, and a
    bucket with few active members is replicated only once.
    """
    active = F.col("active")
    bucket_sizes = members.groupBy("bucket").agg(
        F.ceil(F.sum(F.when(active, row_weight).otherwise(0))).alias("n_active"),
        F.ceil(F.sum(F.when(~active, row_weight).otherwise(0))).alias("n_other"),
        F.count("*").alias("n_members"),
    )
    n_active = F.col("n_active")
    n_other = F.col("n_other")
    chunk = F.col("chunk")
    salt = F.xxhash64(*members.columns)
    assigned_chunk = F.when(active, F.pmod(salt, n_active)).otherwise(
        n_active + F.pmod(salt, n_other)
    )
    partner_chunks = F.sequence(
        F.lit(0), F.when(active, n_active + n_other).otherwise(n_active) - 1
    )
    candidate_buckets = bucket_sizes.where(
        (n_active > 0) & (F.col("n_members") > 1)
    ).drop("n_members")
    return (
        skew_join(
            members, materialize_lookup_table(candidate_buckets, "chunks"), "bucket"
        )
        .withColumn("chunk", assigned_chunk)
        .withColumn("partner", F.explode(partner_chunks))
        .select(
            *members.columns,
            "chunk",
            F.least(chunk, "partner").alias("first_chunk"),
            F.greatest(chunk, "partner").alias("second_chunk"),
        )
    )


def find_edges_within_tiles(tiles: DataFrame, compare: Compare) -> DataFrame:
    """Return the (left, right) edges that ``compare`` finds in each tile.

    Candidate pairs are never materialized as rows.
    """

    def find_partition_edges(rows: Iterator[Any]) -> Iterator[tuple[int, int]]:
        for (_, first_chunk, second_chunk), group in groupby(
            rows, attrgetter(*_TILE_KEYS)
        ):
            tile = list(group)
            n_first = sum(row.chunk == first_chunk for row in tile)
            comparisons = [
                (i, i + 1 if first_chunk == second_chunk else n_first)
                for i in range(n_first)
            ]
            if comparisons := [(i, j) for i, j in comparisons if j < len(tile)]:
                yield from compare(tile, comparisons)

    sorted_tiles = repartition_for_parallelism(tiles, *_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "chunk"
    )
    return map_rows(sorted_tiles, find_partition_edges, "left bigint, right bigint")
