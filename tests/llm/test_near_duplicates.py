from random import Random

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    brute_force_components,
    track_comparison_counts,
    documents,
    generate_random_words,
    split_words,
)
from topicrec.llm import near_duplicates, queries, set_sketch
from topicrec.llm.characters import Sequences, mix64
from topicrec.llm.near_duplicates import (
    SimilarityRule,
    drop_near_duplicates,
    group_near_duplicates,
)


def shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))
    } - {()}


def assert_groups_match_brute_force(result_df, texts, width, threshold_pct):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}

    def is_near_duplicate(a, b):
        if not a or 100 * min(len(a), len(b)) < threshold_pct * max(len(a), len(b)):
            return False
        n_shared = len(a & b)
        return 100 * n_shared >= threshold_pct * (len(a) + len(b) - n_shared)

    components = brute_force_components(shingle_sets, is_near_duplicate)
    assert collect_by_id(result_df) == {
        i: (i, len(shingle_sets[i]), components[i], components[i] == i) for i in texts
    }
    return components


def build_range_sketch(start, end):
    elements = mix64(np.arange(start, end, dtype=np.uint64))
    return set_sketch.sketch(Sequences(elements, np.array([0, len(elements)])))[0]


def test_merged_sketches_equal_the_sketch_of_the_union():
    merged = set_sketch.merge(build_range_sketch(0, 3), build_range_sketch(2, 5000))
    assert (merged == build_range_sketch(0, 5000)).all()
    assert (
        set_sketch.merge(build_range_sketch(0, 0), build_range_sketch(0, 1))
        == build_range_sketch(0, 1)
    ).all()


@pytest.mark.parametrize(
    ("own", "shared", "other"), [(0, 17, 3), (40, 850, 110), (500, 500, 0)]
)
def test_joint_estimate_approximates_jaccard_similarity(own, shared, other):
    true_similarity = shared / (own + shared + other)
    estimates = []
    for start in range(0, 200_000, 2_000):
        left_sketch = build_range_sketch(start, start + own + shared)
        right_sketch = build_range_sketch(start + own, start + own + shared + other)
        sizes = np.array([shared + other])
        joint = set_sketch.JointEstimate(
            left_sketch, own + shared, right_sketch[None], sizes
        )
        estimates.append(joint.similarity()[0])
        assert joint.may_reach(0.85, 5e-6)[0] == (true_similarity >= 0.85)
    assert np.mean(estimates) == pytest.approx(true_similarity, abs=0.01)
    assert np.std(estimates) < 0.03


def test_sample_corpus_groups_match_brute_force(spark, corpus_dir, corpus):
    texts = {doc["doc_id"]: doc["text"] for doc in corpus}
    assert_groups_match_brute_force(
        queries.near_duplicate_groups(spark, corpus_dir), texts, 3, 85
    )


def test_many_similar_documents_lose_no_edges_across_tiles(spark, no_broadcasts):
    rng = Random(2)
    variants = [generate_random_words(rng, 200)]
    for _ in range(150):
        words = list(rng.choice(variants))
        for position in rng.sample(range(200), rng.randint(2, 7)):
            words[position] = generate_random_words(rng, 1)[0]
        variants.append(words)
    texts = [" ".join(words) for words in variants] + EDGE_CASE_TEXTS * 2
    texts += [texts[0].upper()] * 50
    rng.shuffle(texts)
    result_df = group_near_duplicates(
        documents(spark, texts), SimilarityRule(chunk_size=8)
    )
    components = assert_groups_match_brute_force(
        result_df, dict(enumerate(texts)), 5, 80
    )
    assert 30 < len(set(components.values())) < 120


def test_shared_passage_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    rng = Random(13)
    passage = generate_random_words(rng, 140)
    texts = [" ".join(passage + generate_random_words(rng, 45)) for _ in range(2000)]
    texts += [f"{text} more" for text in texts[1:20]]
    comparison_counts = track_comparison_counts(monkeypatch, near_duplicates)
    duplicates = (
        group_near_duplicates(documents(spark, texts)).where("not kept").collect()
    )
    assert {row.doc_id: row.component_id for row in duplicates} == {
        1999 + n: n for n in range(1, 20)
    }
    assert sum(comparison_counts) < 50 * len(texts)


def test_groups_pair_at_similarity_threshold_but_not_below(spark):
    a = generate_random_words(Random(3), 22)
    b = generate_random_words(Random(4), 21)
    texts = [" ".join(words) for words in (a, a[:19], b, b[:18], ["É"], ["é"])]
    result = collect_by_id(
        group_near_duplicates(documents(spark, texts), SimilarityRule(3, 0.85))
    )
    assert [result[i].component_id for i in range(6)] == [0, 0, 2, 3, 4, 5]


def test_deduplicates_rows_and_preserves_columns_and_null_ids(spark):
    ids = [4, 4, 9, None, 6, 7]
    docs = documents(spark, ["same words"] * 4 + [None, None], ids).select(
        "size", "text", "doc_id"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted((row.doc_id for row in deduped_df.collect()), key=str) == [
        4,
        6,
        7,
        None,
    ]


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()


def test_complementary_thue_morse_words_do_not_collide(spark):
    word, complement = (
        "".join(alphabet[n.bit_count() % 2] for n in range(2048))
        for alphabet in ("ab", "ba")
    )
    result = collect_by_id(
        group_near_duplicates(documents(spark, [word, complement, word.upper()]))
    )
    assert [result[doc_id].component_id for doc_id in range(3)] == [0, 1, 0]
