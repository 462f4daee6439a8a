"""Overlapping user clusters. Memberships have user_id, cluster_id, rank and weight columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicrec.operators.dictionaries import has_both_ids
from topicrec.operators.joins import skew_join
from topicrec.operators.ranking import get_top_n_per_group
from topicrec.settings import CATEGORIES
from topicrec.sources.scratch import materialize


def explode_topic_weights(mixtures: DataFrame) -> DataFrame:
    """Explode the ``weights`` array into one row per topic, with ``topic_id`` and ``weight``."""
    return mixtures.select(
        "*", F.posexplode("weights").alias("topic_id", "weight")
    ).drop("weights")


def assign_top_topics(weights: DataFrame, n: int) -> DataFrame:
    """Assign each user to their top ``n`` topics by weight. Weights are not renormalized."""
    ranked = get_top_n_per_group(
        weights, ["user_id"], [F.desc("weight"), "topic_id"], n
    )
    return ranked.select(
        "user_id", "rank", F.col("topic_id").alias("cluster_id"), "weight"
    )


def assign_top_categories(
    encoded_purchases: DataFrame, n: int, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Assign each user to their top ``n`` categories by number of distinct items purchased.

    ``cluster_id`` is the category's index in ``categories``. ``weight`` is its share of the user's
    ``n_items`` across all categories.
    """
    category_index = (
        F.array_position(F.lit(list(categories)), F.col("category")).cast("int") - 1
    )
    counts = (
        encoded_purchases.where(has_both_ids() & (category_index >= 0))
        .groupBy("user_id", category_index.alias("cluster_id"))
        .agg(F.count_distinct("item_id").alias("n_items"))
    )
    share = F.col("n_items") / F.sum("n_items").over(Window.partitionBy("user_id"))
    weighted = counts.withColumn("weight", share)
    ranked = get_top_n_per_group(
        weighted, ["user_id"], [F.desc("n_items"), "cluster_id"], n
    )
    return ranked.select("user_id", "cluster_id", "rank", "n_items", "weight")


def replicate_ratings_by_cluster(
    ratings: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Replicate all of a user's ratings, unweighted, to each of their clusters."""
    members = memberships.select("user_id", "cluster_id")
    return skew_join(ratings, members, "user_id").select("cluster_id", *ratings.columns)


def filter_to_cluster(
    ratings: DataFrame, memberships: DataFrame, cluster_id: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ratings and memberships of a single cluster."""
    members = memberships.where(F.col("cluster_id") == cluster_id)
    return replicate_ratings_by_cluster(ratings, members), members


def bestsellers(ratings: DataFrame, memberships: DataFrame, n: int) -> DataFrame:
    """Return each cluster's top ``n`` items by number of buyers among its members."""
    buyer_counts = (
        replicate_ratings_by_cluster(ratings, memberships)
        .groupBy("cluster_id", "item_id")
        .agg(F.count("*").alias("n_buyers"))
    )
    cluster_sizes = memberships.groupBy("cluster_id").agg(
        F.count("*").alias("n_members")
    )
    ranked = get_top_n_per_group(
        buyer_counts, ["cluster_id"], [F.desc("n_buyers"), "item_id"], n
    )
    return ranked.join(cluster_sizes, "cluster_id").select(
        "cluster_id", "rank", "item_id", "n_buyers", "n_members"
    )


def get_bestseller_candidates(
    ratings: DataFrame, memberships: DataFrame, n: int
) -> DataFrame:
    """Return each cluster's bestsellers as candidates for its members, scored by buyer count."""
    top_items = bestsellers(ratings, memberships, n).select(
        "cluster_id", "item_id", F.col("n_buyers").alias("score")
    )
    members = memberships.select("user_id", "cluster_id")
    return skew_join(members, materialize(top_items, "bestsellers"), "cluster_id")
