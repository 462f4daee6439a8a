"""Text extraction and deduplication for fetched book description records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicrec.functions.strings import SEPARATOR, clean_isbn
from topicrec.operators.ranking import get_top_n_per_group
from topicrec.sources.delimited import intact


def extract_record_texts(descriptions: DataFrame) -> DataFrame:
    """Return ``record_id``, ``item_id`` and ``text`` for each description record.

    Falls back to the title if the intro is missing or contains a field separator, which indicates
    that it was not fetched cleanly.
    """
    intro = F.col("intro")
    text = F.when((intro != "") & ~intro.contains(SEPARATOR), intro).otherwise(
        F.col("title")
    )
    return descriptions.select("record_id", "item_id", text.alias("text"))


def extract_line_texts(parsed_lines: DataFrame) -> DataFrame:
    """Return ``record_id``, ``item_id`` and ``text`` for each well-formed description line."""
    return intact(parsed_lines).select(
        F.col("line_id").alias("record_id"), "item_id", "text"
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the record with the highest ``record_id`` for each item."""
    return get_top_n_per_group(records, ["item_id"], [F.desc("record_id")], 1).drop(
        "rank"
    )


def remap_item_ids(descriptions: DataFrame, items: DataFrame) -> DataFrame:
    """Join each entry of a new item dictionary to the latest record with its title and ISBN.

    ``item_id`` is the new id and ``old_item_id`` is the id under which the record was fetched.
    """
    join_keys = ["title", "isbn"]
    records = descriptions.withColumnRenamed("item_id", "old_item_id").withColumn(
        "isbn", clean_isbn("isbn")
    )
    return items.join(
        get_top_n_per_group(records, join_keys, [F.desc("record_id")], 1).drop("rank"),
        join_keys,
    )
