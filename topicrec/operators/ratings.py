"""Build the user-item matrix from the purchase log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicrec.operators.dictionaries import has_both_ids
from topicrec.operators.ranking import add_row_number
from topicrec.settings import CATEGORIES

USER_ITEM_KEYS = ["user_id", "item_id"]


def filter_by_category(
    purchases: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Return the purchases whose category exactly matches one of ``categories``."""
    return purchases.where(F.col("category").isin(*categories))


def get_distinct_pairs(encoded_purchases: DataFrame) -> DataFrame:
    """Deduplicate purchases into user-item pairs (the ratings), dropping rows missing either id."""
    return encoded_purchases.where(has_both_ids()).select(*USER_ITEM_KEYS).distinct()


def with_unit_rating(pairs: DataFrame) -> DataFrame:
    """Add a constant ``rating`` of 1, since a purchase signals interest but not its strength."""
    return pairs.withColumn("rating", F.lit(1.0))


def count_buyers_per_item(ratings: DataFrame) -> DataFrame:
    """Return ``item_id`` and ``n_buyers`` for every rated item."""
    return ratings.groupBy("item_id").agg(F.count("*").alias("n_buyers"))


def index_rated_items(ratings: DataFrame) -> DataFrame:
    """Return rated items with ``n_buyers`` and a consecutive ``position`` by id, for sampling."""
    numbered = add_row_number(count_buyers_per_item(ratings), ["item_id"], "position")
    return numbered.select("item_id", "position", "n_buyers")


def collect_per_user(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Collect each user's values into a sorted array.

    Intended for exports. Row size grows with the user's history, so the jobs themselves keep
    one row per value.
    """
    return df.groupBy("user_id").agg(
        F.sort_array(F.collect_list(value_col)).alias(output_col)
    )
