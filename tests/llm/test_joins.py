import numpy as np
import pytest
from pyspark.sql import functions as F

from topicrec.llm import bloom
from topicrec.llm.joins import join_with_prefilter


def create_hashes_df(spark, start, end):
    return spark.range(start, end).select(F.xxhash64("id").alias("hash"))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    inserted_df = create_hashes_df(spark, 0, 60_000)
    absent_df = create_hashes_df(spark, 60_000, 160_000)
    might_contain = bloom.BloomFilter(inserted_df).may_hold(F.col("hash"))
    assert inserted_df.where(~might_contain).isEmpty()
    assert absent_df.where(might_contain).count() < 100


def test_empty_bloom_filter_rejects_all_hashes(spark):
    assert (
        not bloom.BloomFilter(create_hashes_df(spark, 0, 0))
        .passes(np.arange(9, dtype=np.uint64))
        .any()
    )


@pytest.mark.parametrize("way", ["broadcast", "filtered", "shuffled"])
def test_all_join_strategies_return_the_same_rows(spark, request, monkeypatch, way):
    if way != "broadcast":
        request.getfixturevalue("no_broadcasts")
    if way == "shuffled":
        monkeypatch.setattr(bloom, "CAPACITY", 1)
    input_rows = [(1, "a"), (2, "b"), (2, "b"), (3, None), (None, "c")]
    input_df = spark.createDataFrame(input_rows, "doc_id int, text string")
    joined_df = join_with_prefilter(
        input_df, spark.range(2, 5).toDF("doc_id"), "doc_id", "wanted"
    )
    assert sorted(joined_df.collect()) == input_rows[1:4]
