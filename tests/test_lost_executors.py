"""Test that results do not depend on executor-local state."""

import pytest

from tests import brute_force
from tests.helpers import create_df, collect_sorted_rows
from topicrec.models import progress
from topicrec.models.factors import fit_factors_reproducibly
from topicrec.queries import dictionaries
from topicrec.settings import FactorSettings

PAIRS = [(user, (user * step) % 17) for user in range(1, 17) for step in (1, 2, 3)]


def simulate_executor_loss(spark):
    """Drop all cached blocks and shuffle outputs, as Spark does when their executor is lost."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.fixture
def losing_executor_before_every_save(spark, monkeypatch):
    original_write = progress.write_packed

    def write_after_executor_loss(df, path):
        simulate_executor_loss(spark)
        original_write(df, path)

    monkeypatch.setattr(progress, "write_packed", write_after_executor_loss)


@pytest.mark.usefixtures("losing_executor_before_every_save")
def test_factor_fit_tolerates_executor_loss(spark, tmp_path):
    settings = FactorSettings(n_factors=2, iterations=2, reg=0.1, alpha=0.1)
    ratings_df = create_df(spark, "user_id int, item_id int", PAIRS)
    _, losses_df = fit_factors_reproducibly(ratings_df, settings, str(tmp_path))
    simulate_executor_loss(spark)
    _, expected = brute_force.fit_als(PAIRS, settings)
    assert [loss for _, loss in collect_sorted_rows(losses_df)] == pytest.approx(
        expected
    )
