"""Lightweight data profiling for sizing a run before starting it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicrec.functions.strings import trim_spaces_and_controls
from topicrec.operators.ratings import count_buyers_per_item
from topicrec.sources.scratch import materialize

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000


def estimate_matrix_size(purchases: DataFrame) -> DataFrame:
    """Count rows and estimate distinct users, titles and pairs per category and for ``all``.

    Only fixed-size sketches are shuffled; the per-category sketches are merged for the total.
    """
    metric_keys = {
        "n_users": ["uid"],
        "n_titles": ["title"],
        "n_pairs": ["uid", "title"],
    }
    sketches = (
        purchases.dropna(subset=["uid", "title"])
        .withColumn("title", trim_spaces_and_controls("title"))
        .groupBy("category")
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.hll_sketch_agg(F.xxhash64(*keys), _SKETCH_BITS).alias(name)
                for name, keys in metric_keys.items()
            ),
        )
    )
    total = sketches.agg(
        F.lit("all").alias("category"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        *(F.hll_union_agg(name).alias(name) for name in metric_keys),
    )
    return sketches.unionByName(total).withColumns(
        {name: F.hll_sketch_estimate(name) for name in metric_keys}
    )


def compute_daily_volume(purchases: DataFrame) -> DataFrame:
    """Count rows and distinct buyers per category and order date."""
    return purchases.groupBy(
        "category", F.col("ordered_at").cast("date").alias("order_day")
    ).agg(F.count("*").alias("n_rows"), F.count_distinct("uid").alias("n_users"))


def estimate_frequent_terms(
    ratings: DataFrame, item_terms: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Return terms that make up at least ``min_share`` of all user documents, with ``n_estimate``.

    Instead of building the documents, this multiplies each item's term counts by its number of
    buyers. That is cheaper than sketching the documents, and is also exact.
    """
    term_counts = materialize(
        item_terms.join(count_buyers_per_item(ratings), "item_id")
        .groupBy("term")
        .agg(F.sum(F.col("n") * F.col("n_buyers")).alias("n_estimate")),
        "term-totals",
    )
    total = term_counts.agg(F.sum("n_estimate")).scalar()
    return term_counts.where(F.col("n_estimate") / total >= min_share)


def estimate_history_quantiles(
    ratings: DataFrame, permilles: Sequence[int] = (100, 500, 900, 990, 999)
) -> DataFrame:
    """Compute approximate quantiles of ``items_per_user`` and ``users_per_item``."""
    ids_by_measure = ratings.select(
        F.col("user_id").alias("items_per_user"),
        F.col("item_id").alias("users_per_item"),
    )
    counts = (
        ids_by_measure.unpivot([], ids_by_measure.columns, "measure", "id")
        .groupBy("measure", "id")
        .count()
    )
    quantiles = F.percentile_approx(
        "count", [p / 1000 for p in permilles], _QUANTILE_ACCURACY
    )
    summaries = counts.groupBy("measure").agg(
        F.count("*").alias("n_values"),
        F.map_from_arrays(F.lit(list(permilles)), quantiles).alias("quantiles"),
    )
    exploded = summaries.select("*", F.explode("quantiles").alias("permille", "value"))
    return exploded.select("measure", "permille", "n_values", "value")
