import re
from itertools import starmap
from random import Random

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_random_words,
    table,
)
from topicrec.llm import decontamination, queries
from topicrec.llm.decontamination import (
    drop_contaminated,
    find_benchmark_items,
    report_contamination,
)
from topicrec.llm.string_tiling import greedy_tiles

TOKENS = st.lists(st.integers(1, 3), max_size=25)


def brute_force_tiles(pattern, text, min_length):
    pattern, text, tiles = [*pattern, "end"], [*text, "other end"], []

    def match_at(pattern_start, text_start):
        length = 0
        while pattern[pattern_start + length] == text[text_start + length]:
            length += 1
        return -length, pattern_start, text_start

    while True:
        length, pattern_start, text_start = min(
            starmap(match_at, np.ndindex(len(pattern), len(text)))
        )
        if (length := -length) < min_length:
            return tiles
        pattern[pattern_start : pattern_start + length] = ["marked"] * length
        text[text_start : text_start + length] = ["taken"] * length
        tiles.append((pattern_start, text_start, length))


@settings(max_examples=400, deadline=None)
@given(TOKENS, TOKENS, st.integers(1, 4))
def test_greedy_tiles_match_brute_force(pattern, text, min_length):
    actual = greedy_tiles(
        np.array(pattern, np.uint64), np.array(text, np.uint64), min_length
    )
    assert actual == brute_force_tiles(pattern, text, min_length)


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, corpus_dir, corpus
):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = list(
        map(
            normalize,
            pq.read_table(f"{corpus_dir}/benchmark.parquet")["text"].to_pylist(),
        )
    )
    texts = {doc["doc_id"]: normalize(doc["text"]) for doc in corpus}
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    result_df = queries.benchmark_overlap(spark, corpus_dir)
    assert dict(result_df.select("doc_id", "contaminated").collect()) == expected
    assert any(expected.values())


def test_detects_reordered_passages_but_not_scattered_words(spark, no_broadcasts):
    item = generate_random_words(Random(10), 20)
    filler = generate_random_words(Random(11), 9)
    passages = {
        "reordered": item[14:] + filler + item[5:14] + item[:5],
        "half": filler + item[:10],
        "under half": item[:9] + filler,
        "one part again and again": item[:6] * 10,
        "reversed": item[::-1],
        "at the end of a long text": filler * 10_000
        + [f"{word.upper()}," for word in item],
    }
    texts = [" ".join(words) for words in passages.values()]
    items = [" ".join(item)] * 3 + [None, "", " ".join(filler[:3])]
    benchmark_df = table(spark, item_id=[8, 7, 7, 1, None, 2], text=items)
    result = collect_by_id(
        report_contamination(documents(spark, texts + EDGE_CASE_TEXTS), benchmark_df)
    )
    assert [result[i].coverage for i in range(len(result))] == [1, 0.5, 0, 0, 0, 1] + [
        0
    ] * 10
    assert (result[0].item_id, result[0].n_items) == (7, 2)
    matched_passages = [
        texts[0][tile.start : tile.end].split() for tile in result[0].tiles
    ]
    assert matched_passages == [item[:5], item[5:14], item[14:]]


def test_shared_template_does_not_cause_join_explosion(spark, monkeypatch):
    rng = Random(12)
    hit_counts = []
    original_join = decontamination.skew_join
    template = generate_random_words(rng, 9)
    items = [template + generate_random_words(rng, 11) for _ in range(200)]
    texts = [
        [*template, "yet", *generate_random_words(rng, 30)] for _ in range(300)
    ] + [items[5][:10]]

    def skew_join_spy(left, right, on):
        joined_df = original_join(left, right, on)
        if left.columns == ["excerpt", "seed"]:
            hit_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(decontamination, "skew_join", skew_join_spy)
    benchmark_df = table(
        spark, item_id=range(len(items)), text=list(map(" ".join, items))
    )
    matches_df = find_benchmark_items(
        documents(spark, list(map(" ".join, texts))), benchmark_df
    )
    assert matches_df.select("doc_id", "item_id", "coverage").collect() == [
        (300, 5, 0.5)
    ]
    assert hit_counts == [1]


def test_matches_with_common_phrases_equal_all_pairs_tiling(spark, no_broadcasts):
    rng = Random(13)
    phrases = [rng.sample(range(1, 1000), rng.randint(4, 9)) for _ in range(5)]

    def generate_sequence(sources, n_parts):
        parts = rng.choices(sources, k=n_parts) + [rng.sample(range(1, 1000), 6)]
        return [word for part in rng.sample(parts, len(parts)) for word in part]

    def to_texts(sequences):
        return [" ".join(map(str, words)) for words in sequences]

    items = [generate_sequence(phrases, rng.randint(1, 3)) for _ in range(40)]
    texts = [
        generate_sequence(phrases + [rng.choice(items)[3:12]], 3) for _ in range(60)
    ]
    expected = set()
    for doc_id, item_id in np.ndindex(len(texts), len(items)):
        token_arrays = (
            np.array(words, np.uint64) for words in (items[item_id], texts[doc_id])
        )
        covered_words = sum(tile.length for tile in greedy_tiles(*token_arrays, 4))
        if 2 * covered_words >= len(items[item_id]):
            expected.add((doc_id, item_id, covered_words))
    benchmark_df = table(spark, item_id=range(len(items)), text=to_texts(items))
    matches_df = find_benchmark_items(documents(spark, to_texts(texts)), benchmark_df)
    assert sorted(
        matches_df.select("doc_id", "item_id", "covered_words").collect()
    ) == sorted(expected)
    assert 100 < len(expected) < len(texts) * len(items) / 2


def test_drop_contaminated_preserves_columns_and_handles_duplicates_and_null_ids(spark):
    item_text = "again and " * 30
    docs = documents(
        spark,
        [EDGE_CASE_TEXTS[-1], item_text, item_text, "clean", "clean"],
        [None, 1, 1, 2, 2],
    )
    clean_df = drop_contaminated(docs, table(spark, item_id=[None], text=[item_text]))
    assert clean_df.columns == docs.columns
    assert [row.doc_id for row in clean_df.collect()] == [2, 2]


def test_empty_tables_have_no_matches(spark):
    empty_benchmark_df = table(spark, item_id=[], text=[])
    assert (
        drop_contaminated(
            documents(spark, ["one two three four"]), empty_benchmark_df
        ).count()
        == 1
    )
    assert report_contamination(documents(spark, []), empty_benchmark_df).isEmpty()
