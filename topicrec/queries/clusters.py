"""Queries that cluster users by their top purchase categories, without using item descriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicrec.models.factors import FactorModel, fit_factors
from topicrec.operators import blend, clusters
from topicrec.operators.dictionaries import decode, has_both_ids
from topicrec.operators.joins import skew_join
from topicrec.operators.ranking import rank_top_items
from topicrec.operators.ratings import (
    USER_ITEM_KEYS,
    collect_per_user,
    get_distinct_pairs,
    with_unit_rating,
)
from topicrec.queries.shared_sql import (
    CATEGORY_LIST_SQL,
    PURCHASES_WITH_IDS_SQL,
    RATINGS_SQL,
    trim_sql,
)
from topicrec.queries.shop import ShopDataset
from topicrec.settings import HybridSettings
from topicrec.sources.scratch import materialize

_SETTINGS = HybridSettings()


def _load_ratings_and_memberships(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return ratings and cluster memberships from a single scan of the purchases."""
    valid_purchases = (
        ShopDataset(spark, data_dir).encoded_purchases().where(has_both_ids())
    )
    interactions = materialize(
        valid_purchases.select(*USER_ITEM_KEYS, "category").distinct(), "bought"
    )
    memberships = clusters.assign_top_categories(
        interactions, _SETTINGS.clusters_per_user
    )
    return get_distinct_pairs(interactions), materialize(memberships, "memberships")


def category_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to clusters for their top three categories by distinct items purchased."""
    encoded = ShopDataset(spark, data_dir).encoded_purchases()
    return clusters.assign_top_categories(encoded, _SETTINGS.clusters_per_user)


CATEGORY_MEMBERSHIPS_SQL = f"""
SELECT user_id, cluster_id,
    row_number() OVER (PARTITION BY user_id ORDER BY n_items DESC, cluster_id)::int AS rank,
    n_items, n_items / sum(n_items) OVER (PARTITION BY user_id) AS weight
FROM (
    SELECT user_id, (list_position({CATEGORY_LIST_SQL}, category) - 1)::int AS cluster_id,
        count(DISTINCT item_id) AS n_items
    FROM {PURCHASES_WITH_IDS_SQL} WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY user_id, category
)
QUALIFY rank <= 3
"""
_MEMBERSHIPS_SQL = f"({CATEGORY_MEMBERSHIPS_SQL})"


def user_cluster_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's cluster IDs into a sorted array."""
    return collect_per_user(
        category_memberships(spark, data_dir), "cluster_id", "cluster_ids"
    )


USER_CLUSTER_LISTS_SQL = f"""
SELECT user_id, list(cluster_id ORDER BY cluster_id) AS cluster_ids
FROM {_MEMBERSHIPS_SQL} GROUP BY user_id
"""


def weight_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each user's membership weights to get the share of their items that their clusters cover."""
    return blend.sum_weights(category_memberships(spark, data_dir))


WEIGHT_TOTALS_SQL = (
    f"SELECT user_id, sum(weight) AS total FROM {_MEMBERSHIPS_SQL} GROUP BY user_id"
)


def cluster_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each cluster's training set from all of its members' ratings."""
    ratings, memberships = _load_ratings_and_memberships(spark, data_dir)
    return with_unit_rating(clusters.replicate_ratings_by_cluster(ratings, memberships))


CLUSTER_RATINGS_SQL = f"""
SELECT cluster_id, user_id, item_id, 1.0::double AS rating
FROM {RATINGS_SQL} JOIN {_MEMBERSHIPS_SQL} USING (user_id)
"""


def cluster_slice(
    spark: SparkSession, data_dir: str, *, cluster_id: int = 0
) -> DataFrame:
    """Return one cluster's training set, joined with each user's membership weight."""
    ratings, members = clusters.filter_to_cluster(
        *_load_ratings_and_memberships(spark, data_dir), cluster_id
    )
    weighted = skew_join(
        with_unit_rating(ratings), members.select("user_id", "weight"), "user_id"
    )
    return weighted.select("cluster_id", *USER_ITEM_KEYS, "rating", "weight")


CLUSTER_SLICE_SQL = f"""
SELECT cluster_id, user_id, item_id, 1.0::double AS rating, weight
FROM {RATINGS_SQL} JOIN {_MEMBERSHIPS_SQL} USING (user_id) WHERE cluster_id = 0
"""


def cluster_bestsellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items in each cluster by number of buyers."""
    ratings, memberships = _load_ratings_and_memberships(spark, data_dir)
    return clusters.bestsellers(ratings, memberships, _SETTINGS.candidates_per_cluster)


CLUSTER_BESTSELLERS_SQL = f"""
SELECT cluster_id,
    row_number() OVER (PARTITION BY cluster_id ORDER BY n_buyers DESC, item_id)::int AS rank,
    item_id, n_buyers, n_members
FROM (SELECT cluster_id, item_id, count(*) AS n_buyers FROM ({CLUSTER_RATINGS_SQL}) GROUP BY ALL)
JOIN (SELECT cluster_id, count(*) AS n_members FROM {_MEMBERSHIPS_SQL} GROUP BY ALL) USING (cluster_id)
QUALIFY rank <= 10
"""
_CANDIDATES_SQL = f"""(
    WITH members AS {_MEMBERSHIPS_SQL}, lists AS ({CLUSTER_BESTSELLERS_SQL})
    SELECT user_id, cluster_id, n_items, weight, item_id, n_buyers
    FROM members JOIN lists USING (cluster_id)
)"""


def _load_bestseller_candidates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    ratings, memberships = _load_ratings_and_memberships(spark, data_dir)
    n_candidates = _SETTINGS.candidates_per_cluster
    return (
        clusters.get_bestseller_candidates(ratings, memberships, n_candidates),
        memberships,
    )


def weight_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user's bestseller candidates as buyer count times membership weight."""
    return blend.weigh(*_load_bestseller_candidates(spark, data_dir))


WEIGHT_CANDIDATES_SQL = f"""
SELECT user_id, cluster_id, item_id, weight * n_buyers AS weighted FROM {_CANDIDATES_SQL}
"""


def blend_cluster_bestsellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten items per user by blending their clusters' bestsellers."""
    candidates, memberships = _load_bestseller_candidates(spark, data_dir)
    # Item counts are proportional to the weights and keep ties free of floating-point error.
    scores = blend.blend(candidates, memberships.withColumn("weight", F.col("n_items")))
    return rank_top_items(scores, _SETTINGS.list_length).select(
        "user_id", "rank", "item_id", "score"
    )


BLEND_CLUSTER_BESTSELLERS_SQL = f"""
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY points DESC, item_id)::int AS rank,
    item_id, points / total AS score
FROM (SELECT user_id, item_id, sum(n_items * n_buyers) AS points FROM {_CANDIDATES_SQL} GROUP BY ALL)
JOIN (SELECT user_id, sum(n_items) AS total FROM {_MEMBERSHIPS_SQL} GROUP BY ALL) USING (user_id)
QUALIFY rank <= 10
"""


def decode_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blended bestseller recommendations with IDs decoded to source uids and titles."""
    return decode(
        blend_cluster_bestsellers(spark, data_dir),
        ShopDataset(spark, data_dir).dictionaries(),
    )


DECODE_RECOMMENDATIONS_SQL = f"""
SELECT uid::varchar AS uid, rank, {trim_sql("title")} AS title, score
FROM ({BLEND_CLUSTER_BESTSELLERS_SQL})
JOIN user_index USING (user_id) JOIN item_index USING (item_id)
"""


def _fit_cluster_models(spark: SparkSession, data_dir: str) -> FactorModel:
    ratings = materialize(cluster_ratings(spark, data_dir), "cluster-ratings")
    return fit_factors(ratings, _SETTINGS.factors, by="cluster_id")


def cluster_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an independent ALS model per cluster and return the factor vectors."""
    return _fit_cluster_models(spark, data_dir).vectors.withColumnRenamed(
        "model_id", "cluster_id"
    )


def cluster_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items per user and cluster, scored by that cluster's model."""
    candidates = _fit_cluster_models(spark, data_dir).recommend(
        _SETTINGS.candidates_per_cluster
    )
    return candidates.select("user_id", "cluster_id", "rank", "item_id", "score")
