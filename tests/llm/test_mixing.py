from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    split_words,
)
from topicrec.llm import queries
from topicrec.llm.mixing import (
    MixSettings,
    allocate_capped_shares,
    plan_mix,
    sainte_lague,
)


@given(
    st.lists(st.tuples(st.integers(1, 50), st.integers(0, 60)), min_size=1),
    st.floats(0, 1),
)
def test_sainte_lague_matches_sequential_allocation(parties, fill_ratio):
    votes, limits = np.array(parties).T
    seats = np.zeros(len(votes), int)
    n_seats = int(fill_ratio * limits.sum())
    for _ in range(n_seats):
        seats[np.argmax(votes / (2 * seats + 1) * (seats < limits))] += 1
    assert sainte_lague(votes, n_seats, limits).tolist() == seats.tolist()


def test_redistributes_excess_from_capped_sources_within_limits():
    weights = np.array([3.0, 1, 2, 0])
    limits = np.array([10, 1000, 45, 50])
    assert allocate_capped_shares(weights, 120, limits).tolist() == [10, 65, 45, 0]
    assert allocate_capped_shares(weights, 5000, limits).tolist() == [10, 1000, 45, 0]
    with pytest.raises(ValueError, match="negative"):
        allocate_capped_shares(-weights, 1, limits)


def test_each_sample_source_is_within_one_block_of_its_target(
    spark, corpus_dir, corpus
):
    rows = queries.source_mix(spark, corpus_dir).collect()
    word_counts = {doc["doc_id"]: len(split_words(doc["text"])) for doc in corpus}
    assert {row.doc_id: row.size for row in rows} == word_counts
    assert all(0 <= row.taken <= 2 * row.size for row in rows)
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(word_counts.values()))
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in rows if row.source == source) - target) <= 64
        )


@pytest.fixture(scope="module")
def odd_docs(spark):
    rng = Random(6)
    texts = [
        " ".join(generate_random_words(rng, rng.randint(1, 60))) for _ in range(90)
    ]
    texts += [*EDGE_CASE_TEXTS, texts[0], "a row without an id"]
    ids = [*range(len(texts) - 2), 0, None]
    return documents(
        spark, texts, ids, source=[("b", None, "a", "b")[(i or 0) % 4] for i in ids]
    )


WEIGHTS = {"a": 1, "b": 3, None: 1}
SETTINGS = MixSettings(volume=0.12, block_words=8, blocks_per_shard=50)


def test_shards_contain_full_blocks_in_proportion_to_source_weights(
    odd_docs, many_partitions
):
    mix = plan_mix(odd_docs, WEIGHTS, SETTINGS)
    assert [row.source for row in mix.sources.collect()] == ["a", "b", None]
    blocks = (
        mix.blocks.groupBy("shard", "source_no", "draw").agg(F.sum("n_words")).collect()
    )
    assert {block[-1] for block in blocks} == {8}
    block_counts = Counter((block.shard, block.source_no) for block in blocks)
    assert block_counts == {
        (row.shard, row.source_no): row.n_blocks for row in mix.quotas.collect()
    }
    for shard in range(len(blocks) // 50):
        assert [block_counts[shard, source] for source in range(3)] == [10, 30, 10]


def test_mixed_document_word_counts_match_reported_usage(odd_docs):
    mix = plan_mix(odd_docs, WEIGHTS, SETTINGS)
    usage = mix.usage().collect()
    mixed_df = mix.documents(odd_docs)
    assert len(usage) == odd_docs.count()
    assert mixed_df.columns == odd_docs.columns
    expected_counts = Counter()
    actual_counts = Counter()
    for row in usage:
        expected_counts[row.doc_id] += row.taken
    original_texts = dict(odd_docs.select("doc_id", "text").collect())
    for row in mixed_df.collect():
        actual_counts[row.doc_id] += len(split_words(row.text))
        assert row.text in original_texts[row.doc_id]
    assert actual_counts == expected_counts

    def rerun(settings):
        return Counter(
            plan_mix(odd_docs.repartition(3), WEIGHTS, settings).usage().collect()
        )

    assert rerun(SETTINGS) == Counter(usage)
    assert rerun(MixSettings(volume=0.12, block_words=8, seed=1)) != Counter(usage)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_produces_empty_mix(spark, texts):
    docs = documents(spark, texts, source=["a"] * len(texts))
    mix = queries.plan_training_mix(docs)
    assert [row[1:5] for row in mix.usage().collect()] == [(0, 0, 0.0, 0)] * len(texts)
    assert mix.documents(docs).isEmpty()
