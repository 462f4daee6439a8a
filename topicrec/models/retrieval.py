"""Top-N item retrieval for a factor model, without scoring every user-item pair.

A score is bounded by the product of the two vectors' norms, and in a model of purchases only
popular items have large norms. Items are therefore bucketed by descending norm. Every user probes
the first bucket to get a score threshold, then only the buckets whose norms are large enough to
reach it (based on Teflioudi, Gemulla and Mykytiuk, 2015). The result is exact.

The user and item DataFrames have model_id, their own id column and ``factors``.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicrec.functions.hashing import bucket
from topicrec.models.arrays import column_to_matrix
from topicrec.operators.joins import skew_join
from topicrec.operators.ranking import rank_top_items
from topicrec.session import shuffle_cleanup_scope, task_slots
from topicrec.sources.scratch import materialize

# Later buckets are four times as large, since shuffling a user to one costs as much as the search.
FIRST_BUCKET_SIZE = 2048
USERS_PER_BATCH = 4096
# A tile is one batch of users paired with one item bucket.
TILES_PER_TASK = 32
# Tiles shuffled at a time per task slot: at most 400 MB with 30 factors.
TILES_PER_SLOT = 128
# Sized so that a batch of scores fits in the CPU cache.
_SCORES_PER_BATCH = 131_072

# Scores are rounded to float32 so that equal vectors tie regardless of how they were multiplied.
_FLOAT32_EPS = float(np.finfo(np.float32).eps)
_FLOAT32_TINY = float(np.finfo(np.float32).tiny)
_FLOAT32_MIN = np.finfo(np.float32).min

_USER_KEYS = ["model_id", "user_id"]
_BUCKET_KEYS = ["model_id", "shelf"]
_CANDIDATES_SCHEMA = (
    "model_id int, user_id bigint, best array<struct<item_id: bigint, score: double>>"
)


def get_top_items(
    users: DataFrame,
    items: DataFrame,
    n_factors: int,
    n: int,
    exclude: DataFrame | None = None,
    tolerance: float = 0.0,
    bucket_size: int = FIRST_BUCKET_SIZE,
) -> DataFrame:
    """Return the top ``n`` items per model and user: model_id, user_id, rank, item_id, score.

    Ties go to the lower item id. Pairs in ``exclude`` (model_id, user_id, item_id) are never
    returned. Buckets that could improve a result by less than ``tolerance`` are also pruned, so no
    returned item scores more than ``tolerance`` below the true n-th best.
    """
    first_bucket_id = F.lit(0).alias("shelf")
    first_probes = users.select(
        *_USER_KEYS, "factors", first_bucket_id, F.lit(-np.inf).alias("to_beat")
    )
    if items.groupBy("model_id").count().where(F.col("count") > bucket_size).isEmpty():
        single_bucket = items.select("*", first_bucket_id)
        return _explode_with_rank(
            search_buckets(first_probes, single_bucket, exclude, n)
        )

    with shuffle_cleanup_scope(users.sparkSession):
        user_norm, item_norm = _build_norm_columns(items, n_factors)
        bucketed_items, bands = _bucket_items_by_norm(
            items.withColumn("length", item_norm), bucket_size
        )
        first_candidates = materialize(
            search_buckets(first_probes, bucketed_items, exclude, n), "finds"
        )
        threshold = F.coalesce(F.get("best", n - 1)["score"] + tolerance, "to_beat")
        user_thresholds = first_probes.join(
            first_candidates, _USER_KEYS, "left"
        ).select(
            *_USER_KEYS,
            "factors",
            threshold.alias("to_beat"),
            user_norm.alias("length"),
        )
        probes = _get_remaining_probes(user_thresholds, bands)
    if probes.isEmpty():
        return _explode_with_rank(first_candidates)
    return merge_bucket_candidates(
        first_candidates.union(search_buckets(probes, bucketed_items, exclude, n)), n
    )


def merge_bucket_candidates(candidates: DataFrame, n: int) -> DataFrame:
    """Merge the per-bucket candidates from ``search_buckets`` into each user's top ``n`` items."""
    ranked = rank_top_items(
        candidates.repartition("user_id").select(*_USER_KEYS, F.inline("best")),
        n,
        _USER_KEYS,
    )
    return ranked.select(*_USER_KEYS, "rank", "item_id", "score")


def _explode_with_rank(candidates: DataFrame) -> DataFrame:
    exploded = candidates.select(
        *_USER_KEYS, F.posexplode("best").alias("place", "find")
    )
    return exploded.select(*_USER_KEYS, (F.col("place") + 1).alias("rank"), "find.*")


def _build_norm_columns(items: DataFrame, n_factors: int) -> tuple[Column, Column]:
    """Build norm columns for user and item ``factors``, in a basis that tightens the score bound.

    Scaling an axis for users and inversely for items leaves scores unchanged. The item vectors are
    whitened to have equal spread along every axis; otherwise a book that everyone buys would
    inflate every user's norm. This collects one small Gram matrix per model to the driver.
    """
    row_sums = [F.sum(F.col("value") * F.col("factors")[k]) for k in range(n_factors)]
    gram_rows = (
        items.select(
            "model_id", "factors", F.posexplode("factors").alias("row", "value")
        )
        .groupBy("model_id", "row")
        .agg(F.array(*row_sums).alias("sums"))
    )
    user_transforms, item_transforms = {}, {}
    for model_id, rows in groupby(
        sorted(gram_rows.collect()), key=lambda row: row.model_id
    ):
        eigenvalues, eigenvectors = np.linalg.eigh([row.sums for row in rows])
        scales = np.sqrt(
            np.maximum(eigenvalues, eigenvalues.max() * 1e-12) + _FLOAT32_TINY
        )
        user_transforms[model_id], item_transforms[model_id] = (
            eigenvectors * scales,
            eigenvectors / scales,
        )
    return _build_transformed_norm(user_transforms), _build_transformed_norm(
        item_transforms
    )


def _build_transformed_norm(transforms: dict[int, np.ndarray]) -> Column:
    @F.arrow_udf("double")
    def compute_norms(model_ids: pa.Array, factors: pa.Array) -> pa.Array:
        models = model_ids.to_numpy()
        vectors = column_to_matrix(factors)
        norms = np.empty(len(models))
        for model_id in np.unique(models):
            mask = models == model_id
            norms[mask] = np.linalg.norm(vectors[mask] @ transforms[model_id], axis=1)
        return pa.array(norms)

    return compute_norms("model_id", "factors")


def _bucket_items_by_norm(
    items: DataFrame, bucket_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the items with their bucket id (``shelf``), and statistics for each norm band.

    The statistics include the maximum norm (``longest``) and last bucket id (``last_shelf``).
    Banding avoids a full sort. There are four bands per doubling of the norm, so a model has at
    most a few hundred. Item positions within a band are arbitrary.
    """

    def get_bucket_id(position: Column) -> Column:
        return F.ceil((position + 1 - bucket_size) / (4 * bucket_size)).cast("int")

    band = F.floor(4 * F.log2(F.greatest("length", F.lit(_FLOAT32_TINY))))
    banded_items = materialize(items.withColumn("band", band), "items")
    cumulative_count = F.sum("n_items").over(
        Window.partitionBy("model_id").orderBy(F.desc("band"))
    )
    bands = materialize(
        banded_items.groupBy("model_id", "band")
        .agg(F.count("*").alias("n_items"), F.max("length").alias("longest"))
        .withColumn("last_place", cumulative_count - 1),
        "bands",
    )
    position = F.col("last_place") - F.pmod(F.xxhash64("item_id"), "n_items")
    bucketed_items = skew_join(banded_items, bands, ["model_id", "band"]).withColumn(
        "shelf", get_bucket_id(position)
    )
    return bucketed_items, bands.withColumn(
        "last_shelf", get_bucket_id(F.col("last_place"))
    )


def _get_remaining_probes(user_thresholds: DataFrame, bands: DataFrame) -> DataFrame:
    """Return a row per user and later bucket that may hold an item scoring at least ``to_beat``."""
    remaining_bands = (
        bands.where(F.col("last_shelf") > 0)
        .groupBy("model_id")
        .agg(F.collect_list(F.struct("longest", "last_shelf")).alias("bands"))
    )

    def can_reach_threshold(band: Column) -> Column:
        upper_bound = F.col("length") * band["longest"] * (1 + _FLOAT32_EPS)
        return upper_bound.cast("float") >= F.col("to_beat")

    last_bucket_id = F.array_max(F.filter("bands", can_reach_threshold)["last_shelf"])
    # Exploding drops users with no bucket left to probe; a filter would scan the bands twice.
    remaining_users = skew_join(user_thresholds, remaining_bands, "model_id").select(
        *_USER_KEYS,
        "factors",
        "to_beat",
        F.explode(F.array_compact(F.array(last_bucket_id))).alias("last"),
    )
    bucket_id = F.explode(F.sequence(F.lit(1), "last"))
    return (
        materialize(remaining_users, "travellers")
        .withColumn("shelf", bucket_id)
        .drop("last")
    )


def search_buckets(
    probes: DataFrame, bucketed_items: DataFrame, exclude: DataFrame | None, n: int
) -> DataFrame:
    """Return the top ``n`` items (``best``) scoring at least ``to_beat`` for each probe.

    A probe pairs a user with a bucket (``shelf``). Each bucket's users are split into batches, and
    its items are replicated to every batch. A large search processes the tiles in waves, freeing
    each wave's shuffle files before starting the next.
    """
    n_batches = F.ceil(F.count("*") / USERS_PER_BATCH).cast("int").alias("n_batches")
    batch_counts = materialize(probes.groupBy(*_BUCKET_KEYS).agg(n_batches), "crowds")
    spark = probes.sparkSession
    n_tiles = batch_counts.agg(F.sum("n_batches")).first()[0] or 0
    n_waves = max(1, ceil(n_tiles / (TILES_PER_SLOT * task_slots(spark))))
    n_tasks = max(task_slots(spark), ceil(n_tiles / n_waves / TILES_PER_TASK))
    if exclude is not None:
        exclusions = (
            skew_join(
                exclude,
                bucketed_items.select(*_BUCKET_KEYS, "item_id"),
                ["model_id", "item_id"],
            )
            .groupBy(*_BUCKET_KEYS, "user_id")
            .agg(F.collect_set("item_id").alias("excluded"))
        )
        if n_waves > 1:
            exclusions = materialize(exclusions, "excluded")

    tile_keys = [*_BUCKET_KEYS, "batch"]
    batch_id = bucket(F.col("n_batches"), "user_id").alias("batch")
    users = skew_join(probes, batch_counts, _BUCKET_KEYS).select(
        batch_id, *probes.columns
    )
    all_batch_ids = F.explode(F.sequence(F.lit(0), F.col("n_batches") - 1))
    replicated_items = (
        bucketed_items.join(batch_counts, _BUCKET_KEYS)
        .select(*_BUCKET_KEYS, all_batch_ids, "item_id", "factors")
        .toDF(*tile_keys, "item_id", "factors")
    )
    wave_id = bucket(n_waves, *(F.col(name).cast("bigint") for name in tile_keys))

    def search_wave(wave: int) -> DataFrame:
        wave_users, items = (
            df.where(wave_id == wave) for df in (users, replicated_items)
        )
        if exclude is not None:
            # Union exclusions with the items; joining them to probes would shuffle every vector.
            wave_exclusions = exclusions.join(
                wave_users.select(*tile_keys, "user_id"), [*_BUCKET_KEYS, "user_id"]
            )
            items = items.unionByName(wave_exclusions, allowMissingColumns=True)
        grouped_users, grouped_items = (
            df.repartition(n_tasks, *tile_keys).groupBy(*tile_keys)
            for df in (wave_users, items)
        )
        return grouped_users.cogroup(grouped_items).applyInArrow(
            partial(_search_bucket, n), _CANDIDATES_SCHEMA
        )

    if n_waves == 1:
        return search_wave(0)
    with shuffle_cleanup_scope(spark):
        candidates = [
            materialize(search_wave(wave), "finds") for wave in range(n_waves)
        ]
    return reduce(DataFrame.union, candidates)


def _search_bucket(n: int, users: pa.Table, items: pa.Table) -> pa.Table:
    """Return each user's top ``n`` candidates in a bucket, best first; omit users with none."""
    if len(users) and "excluded" in items.column_names:
        exclusion_indices = pc.index_in(users["user_id"], items["user_id"])
        users = users.append_column(
            "excluded", items["excluded"].take(exclusion_indices)
        )
        items = items.filter(items["item_id"].is_valid())
    if not (len(users) and len(items)):
        return pa.table({})
    batches = _iter_candidates(users, items.sort_by("item_id"), min(n, len(items)))
    rows, item_ids, scores = map(np.concatenate, zip(*batches, strict=True))
    order = np.lexsort((item_ids, -scores, rows))
    top_indices = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < n]

    user_indices, offsets = np.unique(rows[top_indices], return_index=True)
    candidates = pa.StructArray.from_arrays(
        [item_ids[top_indices], scores[top_indices]], ["item_id", "score"]
    )
    top_items = pa.ListArray.from_arrays(
        np.append(offsets, len(top_indices)).astype(np.int32), candidates
    )
    return users.select(_USER_KEYS).take(user_indices).append_column("best", top_items)


def _iter_candidates(
    users: pa.Table, items: pa.Table, n: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of candidates as (user row indices, item ids, scores).

    A candidate's score must reach both ``to_beat`` and the user's n-th best score in the bucket.
    """
    item_ids = items["item_id"].to_numpy()
    item_vectors = column_to_matrix(items["factors"]).T.copy()
    user_vectors = column_to_matrix(users["factors"])
    thresholds = users["to_beat"].to_numpy()
    batch_size = max(1, _SCORES_PER_BATCH // len(items))
    for start in range(0, len(users), batch_size):
        batch = slice(start, start + batch_size)
        scores = user_vectors[batch] @ item_vectors
        if "excluded" in users.column_names:
            exclusions = users["excluded"][batch].combine_chunks()
            excluded_columns = np.searchsorted(
                item_ids, exclusions.flatten().to_numpy()
            )
            scores[pc.list_parent_indices(exclusions).to_numpy(), excluded_columns] = (
                -np.inf
            )

        eligible_rows = np.flatnonzero(
            scores.max(axis=1).astype(np.float32) >= thresholds[batch]
        )
        scores = scores[eligible_rows].astype(np.float32)
        nth_scores = np.maximum(np.partition(scores, -n, axis=1)[:, -n], _FLOAT32_MIN)
        is_candidate = scores >= nth_scores[:, None]
        if np.count_nonzero(is_candidate) > 2 * n * len(scores):
            # Books with the same buyers all tie; only the n with the lowest ids can be returned.
            is_tied = scores == nth_scores[:, None]
            is_candidate &= ~is_tied | (is_tied.cumsum(axis=1) <= n)
        rows, columns = np.divmod(np.flatnonzero(is_candidate), len(items))
        candidate_scores = scores[rows, columns].astype(np.float64)
        rows = start + eligible_rows[rows]
        meets_threshold = candidate_scores >= thresholds[rows]
        yield rows[meets_threshold], item_ids[
            columns[meets_threshold]
        ], candidate_scores[meets_threshold]
