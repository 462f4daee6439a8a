"""Top-N search over a single model's items, grouped by vector direction and norm.

Centroids are fitted by spherical k-means on a sample, and each item is assigned to a group by its
nearest centroid and its norm. A group's centre and radius bound its scores for a user, so only the
highest-ranked groups are probed. Unlike the buckets in ``retrieval``, this prunes candidates even
when all vectors have the same norm. Users and items have model_id, their id and ``factors``.
"""

from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicrec.functions.hashing import bucket
from topicrec.models.arrays import matrix_to_column, column_to_matrix
from topicrec.models.retrieval import (
    FIRST_BUCKET_SIZE,
    merge_bucket_candidates,
    search_buckets,
    get_top_items,
)
from topicrec.operators.joins import skew_join
from topicrec.sources.scratch import materialize

# Sample sizes: vectors collected to fit centroids, and users searched exactly to calibrate recall.
SAMPLE_SIZE = 20_000
TRIAL_USERS = 1_000
# Norms are binned by powers of two, so at most 1,024 * 25 groups are collected to the driver.
MAX_DIRECTIONS = 1_024
_NUM_NORM_OCTAVES = 12
_K_MEANS_ITERATIONS = 10
_ROWS_PER_BATCH = 256
# Vectors with a smaller norm have no meaningful direction for cosine similarity.
MIN_NORM = 1e-9


def get_approx_top_items(
    users: DataFrame, items: DataFrame, n: int, recall: float
) -> DataFrame:
    """Approximate ``get_top_items`` at roughly the target ``recall``.

    All users probe the same number of groups, calibrated on a sample of users to reach that recall.
    """
    if users.isEmpty() or items.isEmpty():
        return get_top_items(users, items.limit(0), 1, n)
    groups = _Groups.of(users, items)
    sample_users = materialize(
        _sample_by_hash(users, "user_id", TRIAL_USERS), "trial-users"
    )
    exact_top_items = get_top_items(sample_users, items, groups.centres.shape[1], n)
    ground_truth = exact_top_items.join(
        groups.items.select("item_id", "group"), "item_id"
    ).join(sample_users, "user_id")
    group_rank = groups.place_of(F.col("group")).alias("place")
    n_probes = ceil(
        ground_truth.select(group_rank).agg(F.percentile("place", recall)).first()[0]
    )
    # Groups are never empty, so n probes are enough to return n items.
    return merge_bucket_candidates(groups.search(users, n, end=max(n_probes, n)), n)


def find_similar_items(items: DataFrame, n: int) -> DataFrame:
    """Return each item's top ``n`` cosine neighbors as item_id, rank, similar_item_id, similarity.

    Probes the nearest groups first, then every group that could still contain a closer item, so
    the result is exact. Ties go to the lower id. Vectors with a norm below ``MIN_NORM`` are skipped.
    """
    norm = F.sqrt(F.aggregate("factors", F.lit(0.0), lambda acc, x: acc + x * x))
    unit_vector = F.transform("factors", lambda x: x / F.col("length")).alias("factors")
    valid_items = items.withColumn("length", norm).where(F.col("length") >= MIN_NORM)
    normalized_items = materialize(
        valid_items.select("model_id", "item_id", unit_vector), "directions"
    )
    queries = normalized_items.withColumnRenamed("item_id", "user_id")
    if normalized_items.isEmpty():
        neighbors = get_top_items(queries, normalized_items, 1, n)
    else:
        groups = _Groups.of(queries, normalized_items)
        self_pairs = normalized_items.select(
            "model_id", "item_id", F.col("item_id").alias("user_id")
        )
        candidates = materialize(
            groups.search(queries, n, end=n + 1, exclude=self_pairs), "finds"
        )
        nth_best = merge_bucket_candidates(candidates, n).where(F.col("rank") == n)
        bounded_queries = queries.join(
            nth_best.select("user_id", F.col("score").alias("to_beat")), "user_id"
        )
        neighbors = merge_bucket_candidates(
            candidates.union(
                groups.search(bounded_queries, n, start=n + 1, exclude=self_pairs)
            ),
            n,
        )
    output_columns = "item_id", "rank", "similar_item_id", "similarity"
    return neighbors.select("user_id", "rank", "item_id", "score").toDF(*output_columns)


@dataclass(frozen=True)
class _Groups:
    """Index of ``items`` by ``group``. Centres and radii use a basis that whitens the user vectors."""

    items: DataFrame
    user_axes: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    sizes: DataFrame

    @classmethod
    def of(cls, users: DataFrame, items: DataFrame) -> "_Groups":
        user_sample = _l2_normalize(_collect_sample(users, "user_id"))
        variances, axes = np.linalg.eigh(user_sample.T @ user_sample)
        scales = np.sqrt(variances.clip(0) + 1e-4 * variances.max() + 1e-30)
        assigned_items = materialize(_place(items, axes * scales), "placed-items")

        coordinates = [F.col("point")[axis] for axis in range(len(scales))]
        cell_stats = assigned_items.groupBy("cell").agg(
            F.array(*map(F.avg, coordinates)).alias("centre"),
            F.count("*").alias("n_items"),
        )
        cell_stats = materialize(cell_stats, "groups")
        squared_diffs = F.zip_with(
            "point", "centre", lambda x, centre: (x - centre) * (x - centre)
        )
        distance = F.sqrt(
            F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        )
        cell_radii = (
            assigned_items.join(F.broadcast(cell_stats), "cell")
            .groupBy("cell")
            .agg(F.max(distance))
        )
        table = (
            cell_stats.join(cell_radii.toDF("cell", "radius"), "cell")
            .toArrow()
            .sort_by("cell")
        )

        n_buckets = -(-table["n_items"].to_numpy() // FIRST_BUCKET_SIZE)
        group_columns = {
            "cell": table["cell"],
            "group": np.arange(len(table)),
            "n_shelves": n_buckets,
        }
        sizes = F.broadcast(items.sparkSession.createDataFrame(pa.table(group_columns)))
        grouped_items = assigned_items.join(sizes, "cell").drop("point")
        centres = column_to_matrix(table["centre"])
        radii = table["radius"].to_numpy()
        return cls(grouped_items, axes / scales, centres, radii, sizes)

    def promising(
        self, min_score: Column, start: int = 0, end: int | None = None
    ) -> Column:
        """Return a slice of a user's ranked groups, pruning those that cannot reach ``min_score``."""
        user_axes = self.user_axes
        centres = self.centres
        radii = self.radii

        def select_groups(vectors: np.ndarray, min_scores: np.ndarray) -> pa.Array:
            order, upper_bounds = _rank_groups(vectors @ user_axes, centres, radii)
            order = order[:, start:end]
            upper_bounds = np.take_along_axis(upper_bounds, order, axis=1)
            is_candidate = (
                upper_bounds + 1e-6 * (1 + np.abs(upper_bounds)) >= min_scores[:, None]
            )
            offsets = np.append(0, np.cumsum(is_candidate.sum(axis=1)))
            return pa.ListArray.from_arrays(
                offsets.astype(np.int32), order[is_candidate]
            )

        @F.arrow_udf("array<bigint>")
        def select_groups_udf(factors: pa.Array, min_scores: pa.Array) -> pa.Array:
            batches = (
                _split_into_batches(rows)
                for rows in (column_to_matrix(factors), min_scores.to_numpy())
            )
            return pa.concat_arrays(list(map(select_groups, *batches)))

        return select_groups_udf("factors", min_score)

    def place_of(self, group: Column) -> Column:
        """Return the 1-based rank of ``group`` for a user, by descending estimated score."""
        user_axes = self.user_axes
        centres = self.centres
        radii = self.radii

        def find_ranks(vectors: np.ndarray, target_groups: np.ndarray) -> np.ndarray:
            order, _ = _rank_groups(vectors @ user_axes, centres, radii)
            return (order == target_groups[:, None]).argmax(axis=1) + 1

        @F.arrow_udf("bigint")
        def find_ranks_udf(factors: pa.Array, target_groups: pa.Array) -> pa.Array:
            batches = (
                _split_into_batches(rows)
                for rows in (column_to_matrix(factors), target_groups.to_numpy())
            )
            return pa.array(np.concatenate(list(map(find_ranks, *batches))))

        return find_ranks_udf("factors", group)

    def search(
        self,
        users: DataFrame,
        n: int,
        start: int = 0,
        end: int | None = None,
        exclude: DataFrame | None = None,
    ) -> DataFrame:
        """Probe the groups ``promising`` selects for each user, splitting large ones into buckets."""
        if "to_beat" not in users.columns:
            users = users.withColumn("to_beat", F.lit(-np.inf))
        # Materialize before exploding, since one row per probe would duplicate the user vector.
        routes = users.withColumn(
            "groups", self.promising(F.col("to_beat"), start, end)
        )
        user_groups = materialize(routes, "routes").withColumn(
            "group", F.explode("groups")
        )
        bucket_id = F.col("group") + len(self.radii) * F.col("part")
        probes = (
            skew_join(user_groups, self.sizes, "group")
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("n_shelves") - 1)))
            .select(
                "model_id", "user_id", "factors", "to_beat", bucket_id.alias("shelf")
            )
        )
        salted_items = self.items.withColumn(
            "part", bucket(F.col("n_shelves"), "item_id").cast("bigint")
        )
        bucketed_items = salted_items.withColumn("shelf", bucket_id)
        return search_buckets(probes, bucketed_items, exclude, n)


def _rank_groups(
    points: np.ndarray, centres: np.ndarray, radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each user's groups by descending estimated score, and score upper bounds by group id."""
    centre_scores = points @ centres.T
    margins = np.outer(np.linalg.norm(points, axis=1), radii)
    # Discount the margin, since a group's best item rarely aligns exactly with the user vector.
    return (
        np.argsort(-(centre_scores + margins / 3), axis=1, kind="stable"),
        centre_scores + margins,
    )


def _sample_by_hash(df: DataFrame, key: str, size: int) -> DataFrame:
    return df.orderBy(F.xxhash64(key), key).limit(size)


def _collect_sample(df: DataFrame, key: str) -> np.ndarray:
    return column_to_matrix(
        _sample_by_hash(df, key, SAMPLE_SIZE).select("factors").toArrow()["factors"]
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-150)


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(_ROWS_PER_BATCH, len(rows), _ROWS_PER_BATCH))


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [(batch @ centroids.T).argmax(axis=1) for batch in _split_into_batches(points)]
    )


def _place(items: DataFrame, item_axes: np.ndarray) -> DataFrame:
    """Add each item's projection (``point``) and its ``cell`` by nearest centroid and norm bin."""
    sample = _collect_sample(items, "item_id") @ item_axes
    mean_norm = np.linalg.norm(sample, axis=1).mean() + 1e-150
    unit_vectors = _l2_normalize(sample)
    centroids = unit_vectors[: min(ceil(sqrt(items.count()) / 2), MAX_DIRECTIONS)]
    for _ in range(_K_MEANS_ITERATIONS):
        sums = centroids * 1e-9
        np.add.at(sums, _find_nearest_centroids(unit_vectors, centroids), unit_vectors)
        centroids = _l2_normalize(sums)

    @F.arrow_udf("point array<double>, cell bigint")
    def assign_cells_udf(factors: pa.Array) -> pa.Array:
        points = column_to_matrix(factors) @ item_axes
        log_norms = np.log2(
            np.linalg.norm(points, axis=1) / mean_norm + 2.0**-_NUM_NORM_OCTAVES
        )
        norm_bins = np.minimum(np.rint(log_norms), _NUM_NORM_OCTAVES).astype(np.int64)
        cells = norm_bins * MAX_DIRECTIONS + _find_nearest_centroids(points, centroids)
        return pa.StructArray.from_arrays(
            [matrix_to_column(points), cells], ["point", "cell"]
        )

    assigned_items = items.withColumn("location", assign_cells_udf("factors"))
    return assigned_items.select("model_id", "item_id", "factors", "location.*")
