"""Queries that build and profile the user-item matrix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicrec.operators import profiling
from topicrec.operators.ratings import (
    collect_per_user,
    index_rated_items,
    with_unit_rating,
)
from topicrec.queries.shared_sql import RATINGS_SQL
from topicrec.queries.shop import ShopDataset


def distinct_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user-item pairs with repeat purchases deduplicated."""
    return ShopDataset(spark, data_dir).ratings()


DISTINCT_INTERACTIONS_SQL = f"SELECT * FROM {RATINGS_SQL}"


def implicit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training matrix for all models, with a rating of 1 per user and purchased item."""
    return with_unit_rating(ShopDataset(spark, data_dir).ratings())


IMPLICIT_RATINGS_SQL = (
    f"SELECT user_id, item_id, 1.0::double AS rating FROM {RATINGS_SQL}"
)


def item_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchased item with its buyer count and its index for negative sampling."""
    return index_rated_items(ShopDataset(spark, data_dir).ratings())


ITEM_UNIVERSE_SQL = f"""
SELECT item_id, row_number() OVER (ORDER BY item_id) - 1 AS position, count(*) AS n_buyers
FROM {RATINGS_SQL} GROUP BY item_id
"""


def user_item_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's purchased item IDs into a sorted array."""
    user_histories = collect_per_user(
        ShopDataset(spark, data_dir).ratings(), "item_id", "item_ids"
    )
    return user_histories.withColumn("n_items", F.size("item_ids").cast("bigint"))


USER_ITEM_LISTS_SQL = f"""
SELECT user_id, list(item_id ORDER BY item_id) AS item_ids, count(*) AS n_items
FROM {RATINGS_SQL} GROUP BY user_id
"""


def approx_matrix_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, titles and pairs per category using sketches, without ID lookups."""
    return profiling.estimate_matrix_size(ShopDataset(spark, data_dir).kept_purchases())


def approx_history_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of items per user and buyers per item to measure data skew."""
    return profiling.estimate_history_quantiles(ShopDataset(spark, data_dir).ratings())
