"""Fault tolerance tests: the corpus operators must not depend on executor-local state."""

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from tests.test_lost_executors import simulate_executor_loss
from topicrec.llm import queries


@pytest.mark.parametrize("job", [queries.deduplicated_lines, corpus_pipeline.run])
def test_result_is_unchanged_by_executor_loss_after_every_write(
    spark, data_root, monkeypatch, job
):
    data_dir = f"{data_root}/sf0.001"
    original_write = DataFrameWriter.parquet
    expected = sorted(job(spark, data_dir).collect())
    written_paths = []

    def write_then_lose_executor(writer, path, **options):
        original_write(writer, path, **options)
        written_paths.append(path)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_then_lose_executor)
    assert sorted(job(spark, data_dir).collect()) == expected
    assert expected and written_paths
