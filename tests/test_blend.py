from tests.helpers import create_df, collect_sorted_rows
from topicrec.operators.clusters import (
    assign_top_topics,
    filter_to_cluster,
    explode_topic_weights,
)
from topicrec.operators.dictionaries import Dictionaries, decode
from topicrec.sources import schemas

MEMBERSHIPS = "user_id bigint, cluster_id int, weight double"
CANDIDATES = "user_id bigint, cluster_id int, item_id bigint, score double"


def test_top_topics_preserve_weights_and_break_ties_by_lowest_topic_id(spark):
    weights_df = create_df(
        spark, "user_id bigint, weights array<double>", [(5, [0.2, 0.1, 0.5, 0.2])]
    )
    assert collect_sorted_rows(
        assign_top_topics(explode_topic_weights(weights_df), 2)
    ) == [(5, 1, 2, 0.5), (5, 2, 0, 0.2)]


def test_filter_to_cluster_returns_all_member_ratings(spark):
    memberships_df = create_df(
        spark, MEMBERSHIPS, [(5, 0, 0.4), (5, 2, 0.3), (6, 0, 1.0)]
    )
    ratings_df = create_df(
        spark, "user_id bigint, item_id bigint", [(5, 1), (5, 2), (6, 3), (7, 4)]
    )
    cluster_ratings_df, members_df = filter_to_cluster(ratings_df, memberships_df, 2)
    assert collect_sorted_rows(cluster_ratings_df) == [(2, 5, 1), (2, 5, 2)]
    assert collect_sorted_rows(members_df) == [(5, 2, 0.3)]
    assert [
        collect_sorted_rows(df)
        for df in filter_to_cluster(ratings_df, memberships_df, 1)
    ] == [[], []]


def test_decodes_unknown_ids_as_dash(spark):
    dictionaries = Dictionaries(
        create_df(spark, schemas.USER_INDEX_SCHEMA, [(0, 7000000001)]),
        create_df(spark, schemas.ITEM_INDEX_SCHEMA, [(3, " Alpha\r", None)]),
    )
    ranked_df = create_df(
        spark,
        "user_id int, rank int, item_id int, score double",
        [(0, 1, 9, 0.5), (1, 1, 3, 0.25)],
    )
    expected = [("-", 1, "Alpha", 0.25), ("7000000001", 1, "-", 0.5)]
    assert collect_sorted_rows(decode(ranked_df, dictionaries)) == expected
