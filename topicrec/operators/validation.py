"""Data quality and referential integrity checks for purchases, dictionaries and descriptions."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicrec.functions.strings import trim_spaces_and_controls
from topicrec.operators.dictionaries import Dictionaries, encode


def _build_check_report(
    df: DataFrame, n_checked: Column, **failure_counts: Column
) -> DataFrame:
    """Return one row per check, computing all aggregates in a single pass."""
    totals = df.agg(
        n_checked.alias("n_checked"),
        *(count.alias(name) for name, count in failure_counts.items())
    )
    checks = totals.fillna(0).unpivot(
        "n_checked", list(failure_counts), "check_name", "n_failed"
    )
    return checks.select("check_name", "n_checked", "n_failed")


def validate_inputs(
    purchases: DataFrame, dictionaries: Dictionaries, descriptions: DataFrame
) -> DataFrame:
    """Run nine checks and return ``check_name``, ``n_checked`` and ``n_failed`` for each.

    A row may fail several checks. A dictionary entry counts as shadowed, and a description as
    superseded, when a later one has the same key.
    """
    n_rows = F.count("*")
    description_counts = descriptions.groupBy("item_id").agg(
        F.count("*").alias("n_records")
    )
    known_items = dictionaries.items.select("item_id", F.lit(True).alias("listed"))
    reports = [
        _build_check_report(
            encode(purchases.select("uid", "title"), dictionaries),
            n_rows,
            null_uid=n_rows - F.count("uid"),
            null_title=n_rows - F.count("title"),
            unknown_uid=F.count("uid") - F.count("user_id"),
            unknown_title=F.count("title") - F.count("item_id"),
        ),
        _build_check_report(
            dictionaries.users, n_rows, shadowed_user=n_rows - F.count_distinct("uid")
        ),
        _build_check_report(
            dictionaries.items.join(description_counts, "item_id", "left"),
            n_rows,
            shadowed_item=n_rows - F.count_distinct(trim_spaces_and_controls("title")),
            undescribed_item=n_rows - F.count("n_records"),
        ),
        _build_check_report(
            description_counts.join(known_items, "item_id", "left"),
            F.sum("n_records"),
            orphan_description=F.sum(
                F.when(F.col("listed").isNull(), F.col("n_records"))
            ),
            superseded_description=F.sum("n_records") - n_rows,
        ),
    ]
    return reduce(DataFrame.unionByName, reports)
