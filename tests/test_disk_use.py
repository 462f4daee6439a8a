"""Test that jobs clean up scratch tables and shuffle files as they run."""

import threading
import time
from contextlib import contextmanager

import pytest

from tests.helpers import create_df, list_shuffle_files, write_parquet
from topicrec.models import blocks
from topicrec.models.factors import fit_factors
from topicrec.operators.dictionaries import Dictionaries
from topicrec.operators.documents import Corpus
from topicrec.settings import FactorSettings, HybridSettings, TopicSettings
from topicrec.sources import scratch
from topicrec.streaming.scoring import ScoreStream

FACTORS = FactorSettings(n_factors=2, iterations=1, reg=0.05, alpha=0.5)
HYBRID = HybridSettings(TopicSettings(n_topics=3, iterations=1), FACTORS)
PAIRS = sorted(
    {(user, user * step % 31) for user in range(1, 31) for step in range(1, 7)}
)
LINES = "line_id bigint, file_name string, line string"
# Synthetic purchase record.
DELIVERY = [(1, "a.csv", "1,1,30,,novels,1,100,2024-01-31 09:05:00")]


@pytest.fixture
def ratings(spark):
    return create_df(spark, "user_id bigint, item_id bigint", PAIRS)


@pytest.fixture
def purchases(ratings):
    return ratings.selectExpr("user_id AS uid", "string(item_id) AS title")


@pytest.fixture
def dictionaries(spark):
    users_df = spark.range(31, numPartitions=1).selectExpr("id AS user_id", "id AS uid")
    return Dictionaries(
        users_df, users_df.selectExpr("uid AS item_id", "string(uid) AS title")
    )


@pytest.fixture
def corpus(spark):
    vocab_df = create_df(
        spark, "term string, term_id int", [(f"t{n}", n) for n in range(7)]
    )
    item_terms = [(item, item % 7, 2) for item in range(31)]
    return Corpus(
        vocab_df, create_df(spark, "item_id bigint, term_id int, n bigint", item_terms)
    )


@pytest.fixture
def leaving_only(spark, monkeypatch, tmp_path):
    """Return a context manager asserting only given tables and up to ``caches`` shuffles remain."""

    def get_shuffle_ids():
        return {file.name.split("_")[1] for file in list_shuffle_files(spark)}

    @contextmanager
    def assert_cleanup(*expected_labels, caches=0):
        monkeypatch.setattr(
            scratch, "_shared_folder", lambda spark: f"{tmp_path}/scratch"
        )
        initial_ids = get_shuffle_ids()
        yield
        remaining_labels = [
            path.name.rpartition("-")[0] for path in tmp_path.glob("scratch/*")
        ]
        assert sorted(remaining_labels) == sorted(expected_labels)
        deadline = time.monotonic() + 10
        while (
            len(get_shuffle_ids() - initial_ids) > caches
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        assert len(get_shuffle_ids() - initial_ids) <= caches

    return assert_cleanup


def test_fit_factors_retains_only_model_table(ratings, leaving_only):
    with leaving_only("model", caches=2):
        model = fit_factors(ratings, FACTORS)
    assert model.users.count() == 30


def test_user_fold_in_cleans_up_blocks_and_shuffle_files(ratings, leaving_only):
    model = fit_factors(ratings, FACTORS)
    with leaving_only("ratings", "user-vectors", caches=2):
        new_user_model = model.for_users(
            ratings.selectExpr("-user_id AS user_id", "item_id")
        )
    assert new_user_model.users.where("user_id < 0").count() == 30


def test_stream_cleans_up_micro_batch_shuffle_files(
    spark, ratings, dictionaries, tmp_path, leaving_only
):
    write_parquet(f"{tmp_path}/lines/first.parquet", LINES, DELIVERY)
    model = fit_factors(ratings, FACTORS)
    job = ScoreStream(
        spark, f"{tmp_path}/job", dictionaries, model, ratings, ["novels"]
    )
    with leaving_only():
        scores_df = job.catch_up(
            spark.readStream.schema(LINES).parquet(f"{tmp_path}/lines")
        )
    assert [(row.user_id, row.item_id) for row in scores_df.collect()] == [(1, 30)]
