"""Idempotent incremental updates to stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicrec.functions.strings import trim_spaces_and_controls
from topicrec.operators.descriptions import get_latest_records, extract_line_texts
from topicrec.operators.dictionaries import (
    build_new_item_entries,
    build_new_user_entries,
)
from topicrec.operators.ratings import filter_by_category
from topicrec.plans.intake import take_records
from topicrec.settings import CATEGORIES
from topicrec.sources import delimited, schemas
from topicrec.sources.scratch import materialize, write_and_reload
from topicrec.sources.tables import AppendTable, KeyedTable, newest


def open_user_table(spark: SparkSession, path: str) -> AppendTable:
    """Open the user dictionary table."""
    return AppendTable(spark, path, schemas.USER_INDEX_SCHEMA)


def open_item_table(spark: SparkSession, path: str) -> AppendTable:
    """Open the item dictionary table."""
    return AppendTable(spark, path, schemas.ITEM_INDEX_SCHEMA)


def open_text_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table that holds each item's current text."""
    return KeyedTable(
        spark, path, "item_id bigint, text string", ["item_id"], {"text": newest}
    )


def open_ownership_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of first and last order timestamps per user and title."""
    return KeyedTable(
        spark,
        path,
        "uid bigint, title string, first_ordered_at timestamp_ntz, last_ordered_at timestamp_ntz",
        ["uid", "title"],
        {"first_ordered_at": F.min, "last_ordered_at": F.max},
    )


def _read_with_is_new(table: AppendTable, version: int) -> DataFrame:
    with_is_new = table.read(versions=True).withColumn(
        "is_new", F.col("version") == version
    )
    return with_is_new.drop("version")


def _read_with_merge_action(
    table: KeyedTable, version: int, matched_label: str, unmatched_label: str
) -> DataFrame:
    action = (
        F.when(F.col("first_version") == version, "inserted")
        .when(F.col("last_version") == version, matched_label)
        .otherwise(unmatched_label)
    )
    with_action = table.read(versions=True).withColumn("action", action)
    return with_action.drop("first_version", "last_version")


def extend_users(user_table: AppendTable, purchases: DataFrame) -> DataFrame:
    """Append new buyers, preserving existing ids, and return the dictionary with ``is_new``."""
    return _read_with_is_new(
        user_table,
        user_table.append(build_new_user_entries(purchases, user_table.read())),
    )


def extend_items(item_table: AppendTable, purchases: DataFrame) -> DataFrame:
    """Append new editions, preserving existing ids, and return the dictionary with ``is_new``."""
    return _read_with_is_new(
        item_table,
        item_table.append(build_new_item_entries(purchases, item_table.read())),
    )


def upsert_texts(
    text_table: KeyedTable, lines: DataFrame, quarantine_path: str
) -> DataFrame:
    """Upsert fetched description lines into the table, writing only new or changed texts.

    Returns the table with each item's ``action``: inserted, updated or unchanged.
    """
    parsed = materialize(delimited.parse_description_lines(lines), "parsed")
    write_and_reload(delimited.damaged(parsed), quarantine_path)
    incoming = get_latest_records(extract_line_texts(parsed))
    existing = text_table.read().withColumnRenamed("text", "stored_text")
    changes = incoming.join(existing, "item_id", "left").where(
        ~F.equal_null("text", "stored_text")
    )
    return _read_with_merge_action(
        text_table, text_table.upsert(changes), "updated", "unchanged"
    )


def build_ownership_rows(
    purchases: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Aggregate purchases into rows for the ownership table (see ``open_ownership_table``)."""
    return (
        filter_by_category(purchases, categories)
        .dropna(subset=["uid", "title"])
        .groupBy("uid", trim_spaces_and_controls("title").alias("title"))
        .agg(
            F.min("ordered_at").alias("first_ordered_at"),
            F.max("ordered_at").alias("last_ordered_at"),
        )
    )


def upsert_purchase_batch(
    ownership_table: KeyedTable,
    lines: DataFrame,
    quarantine_path: str,
    categories: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Upsert a batch of CSV purchase lines into the ownership table.

    Returns the table with each pair's ``action``: inserted, matched or untouched.
    """
    records = take_records(lines, quarantine_path).rows
    version = ownership_table.upsert(build_ownership_rows(records, categories))
    return _read_with_merge_action(ownership_table, version, "matched", "untouched")
