"""Queries that assign surrogate IDs to users and items and use them to encode purchases."""

from pyspark.sql import DataFrame, SparkSession

from topicrec.operators.descriptions import remap_item_ids
from topicrec.operators.dictionaries import (
    select_natural_keys,
    build_item_dictionary,
    build_user_dictionary,
    resolve_keys,
)
from topicrec.operators.validation import validate_inputs
from topicrec.plans import updates
from topicrec.queries.shared_sql import (
    PURCHASES_WITH_IDS_SQL,
    FILTERED_PURCHASES_SQL,
    trim_sql,
)
from topicrec.queries.shop import ShopDataset

_CLEAN_ISBN_SQL = f"coalesce({trim_sql('isbn')}, '')"


def category_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter purchases to the five default categories, keeping all columns."""
    return ShopDataset(spark, data_dir).kept_purchases()


CATEGORY_FILTER_SQL = f"SELECT * FROM {FILTERED_PURCHASES_SQL}"


def key_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the uid, untrimmed title and cleaned ISBN of each filtered purchase."""
    return select_natural_keys(ShopDataset(spark, data_dir).kept_purchases())


KEY_PROJECTION_SQL = (
    f"SELECT uid, title, {_CLEAN_ISBN_SQL} AS isbn FROM {FILTERED_PURCHASES_SQL}"
)


def user_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each buyer a zero-based sequential ID, ordered by uid."""
    return build_user_dictionary(ShopDataset(spark, data_dir).kept_purchases()).select(
        "uid", "user_id"
    )


USER_DICTIONARY_SQL = f"""
SELECT uid, row_number() OVER (ORDER BY uid) - 1 AS user_id
FROM (SELECT DISTINCT uid FROM {FILTERED_PURCHASES_SQL} WHERE uid IS NOT NULL)
"""


def item_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each purchased edition a zero-based sequential ID, ordered by title and ISBN."""
    return build_item_dictionary(ShopDataset(spark, data_dir).kept_purchases()).select(
        "title", "isbn", "item_id"
    )


ITEM_DICTIONARY_SQL = f"""
SELECT title, isbn, row_number() OVER (ORDER BY title, isbn) - 1 AS item_id
FROM (SELECT DISTINCT title, isbn FROM ({KEY_PROJECTION_SQL}) WHERE title IS NOT NULL)
"""


def extend_user_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new users to a stored copy of the user dictionary and return the result."""
    shop = ShopDataset(spark, data_dir)
    user_table = updates.open_user_table(spark, shop.new_path("users"))
    user_table.append(shop.table("user_index"))
    return updates.extend_users(user_table, shop.kept_purchases())


EXTEND_USER_INDEX_SQL = f"""
SELECT user_id, uid, false AS is_new FROM user_index
UNION ALL
SELECT (SELECT coalesce(max(user_id), -1) FROM user_index) + row_number() OVER (ORDER BY uid),
    uid, true
FROM (SELECT uid FROM {FILTERED_PURCHASES_SQL} WHERE uid IS NOT NULL EXCEPT SELECT uid FROM user_index)
"""


def extend_item_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new editions to a stored copy of the item dictionary and return the result."""
    shop = ShopDataset(spark, data_dir)
    item_table = updates.open_item_table(spark, shop.new_path("items"))
    item_table.append(shop.table("item_index"))
    return updates.extend_items(item_table, shop.kept_purchases())


EXTEND_ITEM_INDEX_SQL = f"""
SELECT item_id, title, isbn, false AS is_new FROM item_index
UNION ALL
SELECT (SELECT coalesce(max(item_id), -1) FROM item_index)
    + row_number() OVER (ORDER BY title, isbn), title, isbn, true
FROM (
    SELECT title, {_CLEAN_ISBN_SQL} AS isbn FROM {FILTERED_PURCHASES_SQL} WHERE title IS NOT NULL
    EXCEPT SELECT title, {_CLEAN_ISBN_SQL} FROM item_index
)
"""


def key_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dictionary entry's resolved ID, showing which entries share a lookup key."""
    return resolve_keys(ShopDataset(spark, data_dir).dictionaries())


KEY_RESOLUTION_SQL = f"""
SELECT *, max(id) OVER same_key AS resolved_id, count(*) OVER same_key AS n_entries
FROM (
    SELECT 'user' AS dictionary, user_id AS id, uid::varchar AS lookup_key FROM user_index
    UNION ALL SELECT 'item', item_id, {trim_sql("title")} FROM item_index
)
WINDOW same_key AS (PARTITION BY dictionary, lookup_key)
"""


def rekey_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remap fetched descriptions to the IDs of a rebuilt item dictionary."""
    shop = ShopDataset(spark, data_dir)
    rekeyed = remap_item_ids(
        shop.table("item_descriptions"), build_item_dictionary(shop.kept_purchases())
    )
    return rekeyed.select("item_id", "old_item_id", "record_id", "title", "intro")


REKEY_DESCRIPTIONS_SQL = f"""
SELECT i.item_id, d.item_id AS old_item_id, record_id, title, intro
FROM ({ITEM_DICTIONARY_SQL}) i
JOIN (SELECT * REPLACE ({_CLEAN_ISBN_SQL} AS isbn) FROM item_descriptions) d USING (title, isbn)
QUALIFY record_id = max(record_id) OVER (PARTITION BY i.item_id)
"""


def encode_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filtered purchases with their user and item IDs, which are null for unmatched keys."""
    encoded = ShopDataset(spark, data_dir).encoded_purchases()
    return encoded.select("order_id", "uid", "title", "user_id", "item_id")


ENCODE_PURCHASES_SQL = (
    f"SELECT order_id, uid, title, user_id, item_id FROM {PURCHASES_WITH_IDS_SQL}"
)


def validate_job_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per data quality check across purchases, dictionaries and descriptions."""
    shop = ShopDataset(spark, data_dir)
    return validate_inputs(
        shop.kept_purchases(), shop.dictionaries(), shop.table("item_descriptions")
    )


_CHECKS = {
    "null_uid": (FILTERED_PURCHASES_SQL, "uid IS NULL"),
    "null_title": (FILTERED_PURCHASES_SQL, "title IS NULL"),
    "unknown_uid": (PURCHASES_WITH_IDS_SQL, "uid IS NOT NULL AND user_id IS NULL"),
    "unknown_title": (PURCHASES_WITH_IDS_SQL, "title IS NOT NULL AND item_id IS NULL"),
    "shadowed_user": ("user_index", "user_id < max(user_id) OVER (PARTITION BY uid)"),
    "shadowed_item": (
        "item_index",
        f"item_id < max(item_id) OVER (PARTITION BY {trim_sql('title')})",
    ),
    "undescribed_item": (
        "item_index",
        "item_id NOT IN (SELECT item_id FROM item_descriptions)",
    ),
    "orphan_description": (
        "item_descriptions",
        "item_id NOT IN (SELECT item_id FROM item_index)",
    ),
    "superseded_description": (
        "item_descriptions",
        "record_id < max(record_id) OVER (PARTITION BY item_id)",
    ),
}
VALIDATE_JOB_INPUTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS check_name, count(*) AS n_checked, count(*) FILTER (failed) AS n_failed
    FROM (SELECT {condition} AS failed FROM {relation})"""
    for name, (relation, condition) in _CHECKS.items()
)
