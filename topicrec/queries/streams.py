"""Queries that run each streaming job until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from topicrec.models.factors import fit_factors
from topicrec.operators.profiling import compute_daily_volume
from topicrec.operators.ratings import filter_by_category
from topicrec.queries.shared_sql import PURCHASES_WITH_IDS_SQL, FILTERED_PURCHASES_SQL
from topicrec.queries.shop import ShopDataset
from topicrec.settings import GLOBAL_FACTOR_SETTINGS
from topicrec.streaming.descriptions import TermCountStream
from topicrec.streaming.purchases import (
    InteractionStream,
    SnapshotStream,
    UserDictionaryStream,
    UserTermStream,
)
from topicrec.streaming.scoring import ScoreStream


def stream_category_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a snapshot from the purchase stream and return its daily volume per category."""
    shop = ShopDataset(spark, data_dir)
    job = SnapshotStream(spark, shop.new_path("snapshot"))
    return compute_daily_volume(
        job.catch_up(filter_by_category(shop.stream("purchases")))
    )


DAILY_VOLUME_SQL = f"""
SELECT category, ordered_at::date AS order_day, count(*) AS n_rows, count(DISTINCT uid) AS n_users
FROM {FILTERED_PURCHASES_SQL} GROUP BY ALL
"""


def stream_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the purchase stream into a count and first order time per user-item pair."""
    shop = ShopDataset(spark, data_dir)
    job = InteractionStream(spark, shop.new_path("interactions"), shop.dictionaries())
    return job.catch_up(filter_by_category(shop.stream("purchases")))


INTERACTIONS_SQL = f"""
SELECT user_id, item_id, count(*) AS n_purchases, min(ordered_at) AS first_ordered_at
FROM {PURCHASES_WITH_IDS_SQL} WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL
"""


def stream_user_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each new user an ID on their first purchase and return the updated dictionary."""
    shop = ShopDataset(spark, data_dir)
    job = UserDictionaryStream(
        spark, shop.new_path("dictionary"), shop.table("user_index")
    )
    return job.catch_up(filter_by_category(shop.stream("purchases")))


def stream_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nouns incrementally from the stream of description records."""
    shop = ShopDataset(spark, data_dir)
    job = TermCountStream(
        spark, shop.new_path("term-counts"), shop.language().find_nouns
    )
    return job.catch_up(shop.stream("item_descriptions"))


def stream_user_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-user noun counts from the purchase stream, counting each item once per user."""
    shop = ShopDataset(spark, data_dir)
    job = UserTermStream(
        spark, shop.new_path("profiles"), shop.dictionaries(), shop.item_terms()
    )
    return job.catch_up(filter_by_category(shop.stream("purchases")))


def stream_score_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the global model, then score each purchase in the stream of CSV lines."""
    shop = ShopDataset(spark, data_dir)
    ratings = shop.stored_ratings()
    model = fit_factors(ratings, GLOBAL_FACTOR_SETTINGS, path=shop.new_path("model"))
    job = ScoreStream(
        spark, shop.new_path("scores"), shop.dictionaries(), model, ratings
    )
    return job.catch_up(shop.stream("purchase_csv"))
