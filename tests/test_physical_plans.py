"""Test physical plans when no table is small enough to broadcast and one key is skewed."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from topicrec.operators.dictionaries import Dictionaries, encode
from topicrec.operators.documents import count_per_user
from topicrec.operators.joins import skew_join, repartition_for_parallelism
from topicrec.operators.ranking import rank_top_items
from topicrec.operators.ratings import get_distinct_pairs
from topicrec.queries import clusters, dictionaries, ratings, text
from topicrec.streaming.purchases import UserTermStream


@pytest.fixture(autouse=True)
def as_on_a_large_shop(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.shuffle.partitions": "32",
        }
    )


def get_executed_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def make_skewed_key(remainder, n_keys):
    uniform_key = F.pmod(F.xxhash64("id", F.lit(remainder)), n_keys)
    return F.when(F.col("id") % 3 == remainder, 0).otherwise(uniform_key)


def test_encode_uses_skew_joins_for_hot_user_and_item(spark, capsys):
    purchases_df = spark.range(60_000, numPartitions=16).select(
        F.md5(F.col("id").cast("string")).alias("order"),
        make_skewed_key(0, 5000).alias("uid"),
        make_skewed_key(1, 5000).cast("string").alias("title"),
    )
    users_df = spark.range(5000).selectExpr("id AS user_id", "id AS uid")
    items_df = spark.range(5000).selectExpr("id AS item_id", "string(id) AS title")
    encoded_df = encode(purchases_df, Dictionaries(users_df, items_df))
    assert get_executed_plan(encoded_df, capsys).count("skew=true") == 2
    assert (
        get_distinct_pairs(encoded_df).count()
        == purchases_df.drop("order").distinct().count()
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, capsys):
    df = spark.range(60_000, numPartitions=16).select(
        make_skewed_key(0, 500).alias("key"), F.xxhash64("id").alias("value")
    )
    min_df = df.groupBy("key").agg(F.min("value").alias("lowest"))

    def get_aggregation_plan(joined_df):
        return get_executed_plan(
            joined_df.groupBy("key").agg(F.max("value"), F.max("lowest")), capsys
        )

    assert "skew=true" not in get_aggregation_plan(df.join(min_df, "key"))
    assert "skew=true" in get_aggregation_plan(skew_join(df, min_df, "key"))


def test_ratings_terms_join_has_no_consecutive_shuffles(spark, data_root, capsys):
    text.user_term_counts(spark, f"{data_root}/sf0.001").explain()
    all_nodes = [
        line.lstrip(" :+-").split(" ")[0]
        for line in capsys.readouterr().out.splitlines()
    ]
    nodes = [node for node in all_nodes if node not in ("Project", "Filter")]
    assert "Exchange" in nodes and ("Exchange", "Exchange") not in pairwise(nodes)


def test_repartition_uses_configured_shuffle_partitions(spark, configure, capsys):
    configure({"spark.sql.shuffle.partitions": "20000"})
    repartition_for_parallelism(spark.range(10), "id").explain()
    assert ", 20000)" in capsys.readouterr().out


def test_stream_runs_skew_join_outside_stateful_plan(
    spark, tmp_path, capsys, monkeypatch
):
    purchases_df = spark.range(60_000, numPartitions=16).select(
        make_skewed_key(0, 5000).alias("uid"), F.col("id").cast("string").alias("title")
    )
    purchases_df.write.parquet(f"{tmp_path}/log")
    users_df = spark.range(5000).selectExpr("id AS user_id", "id AS uid")
    items_df = spark.range(60_000).selectExpr("id AS item_id", "string(id) AS title")
    terms_df = items_df.selectExpr("item_id", "'book' AS term", "1L AS n")
    plans = []

    def capture_plan_and_count(pairs_df, *args):
        plans.append(get_executed_plan(pairs_df, capsys))
        return count_per_user(pairs_df, *args)

    monkeypatch.setattr(
        "topicrec.streaming.purchases.count_per_user", capture_plan_and_count
    )
    job = UserTermStream(
        spark, f"{tmp_path}/job", Dictionaries(users_df, items_df), terms_df
    )
    query = job.start(
        spark.readStream.schema(purchases_df.schema).parquet(f"{tmp_path}/log")
    )
    query.awaitTermination()
    query.explain()
    stateful_plan = capsys.readouterr().out
    assert "State" in stateful_plan or "Deduplicate" in stateful_plan
    assert "Join" not in stateful_plan and "skew=true" in plans[0]


def test_top_n_applies_partial_group_limit_before_shuffle(spark, capsys):
    df = spark.range(1000).selectExpr(
        "id % 2 AS user_id", "id AS item_id", "hash(id) AS score"
    )
    assert "row_number(), 10, Partial" in get_executed_plan(
        rank_top_items(df, 10), capsys
    )


def test_purchase_log_scan_uses_predicate_pushdown_and_column_pruning(
    spark, data_root, capsys
):
    ratings.implicit_ratings(spark, f"{data_root}/sf0.001").explain("formatted")
    plan = capsys.readouterr().out
    assert "PushedFilters: [In(category" in plan
    assert "ReadSchema: struct<uid:bigint,title:string,category:string>" in plan


@pytest.mark.parametrize(
    "query",
    [
        dictionaries.item_dictionary,
        text.user_term_counts,
        clusters.blend_cluster_bestsellers,
    ],
)
def test_plan_avoids_single_partition_broadcast_cartesian_and_python(
    spark, data_root, capsys, query
):
    plan = get_executed_plan(query(spark, f"{data_root}/sf0.001"), capsys)
    for node in ("SinglePartition", "Broadcast", "CartesianProduct", "Python"):
        assert node not in plan
