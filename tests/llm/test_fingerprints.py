import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from topicrec.llm.fingerprints import (
    fingerprint_texts,
    fingerprint_similarity,
    extract_lz78_phrases,
)


def jaccard_similarity(left, right):
    left = extract_lz78_phrases(left)
    right = extract_lz78_phrases(right)
    return len(left & right) / len(left | right)


def test_each_lz78_phrase_is_the_shortest_unseen_prefix():
    assert extract_lz78_phrases("aababcabca") == {"a", "ab", "abc", "abca"}
    assert extract_lz78_phrases("abab🙂a") == {"a", "b", "ab", "🙂"}


def test_fingerprint_similarity_approximates_jaccard_similarity(spark, corpus):
    texts = [doc["text"] for doc in corpus[:150]] + ["abcabc"]
    variants = [
        text[: len(text) * (i % 4) // 4] + texts[i - 1][:900]
        for i, text in enumerate(texts)
    ]
    variants[-1] = "abcd"
    result_df = fingerprint_texts(documents(spark, texts, other=variants), ["other"])
    rows = result_df.withColumn(
        "again", fingerprint_similarity("other_fingerprint", "fingerprint")
    ).collect()
    errors = [
        row.near_other - jaccard_similarity(texts[row[0]], variants[row[0]])
        for row in rows
    ]
    assert np.abs(errors).max() < 0.1
    assert np.mean(errors) == pytest.approx(0, abs=0.02)
    assert errors[-1] == 0
    assert all(row.again == row.near_other for row in rows)


def test_identical_texts_share_fingerprints_and_long_texts_are_not_truncated(
    spark, corpus
):
    long_text = EDGE_CASE_TEXTS[-2] + corpus[0]["text"]
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, long_text],
        [None] * 11,
        copy=[*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-2]],
    )
    *identical_rows, long_row = fingerprint_texts(docs, ["copy"]).collect()
    assert all(
        row.fingerprint == row.copy_fingerprint and row.near_copy == 1
        for row in identical_rows
    )
    assert [row.fingerprint for row in identical_rows[:2]] == ["", ""]
    assert len({row.fingerprint for row in identical_rows}) == len(EDGE_CASE_TEXTS) - 1
    assert long_row.near_copy < 0.9


def test_invalid_utf8_is_treated_as_replacement_character(spark):
    # Synthetic text, deliberately corrupted with an invalid UTF-8 byte.
    docs = documents(spark, ["a\ufffd"]).withColumn(
        "broken", F.lit(b"a\xff").cast("string")
    )
    assert fingerprint_texts(docs, ["broken"]).first().near_broken == 1


def test_empty_input_returns_no_fingerprints(spark):
    assert fingerprint_texts(documents(spark, [])).isEmpty()
