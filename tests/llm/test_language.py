import zlib
from collections import Counter

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents
from topicrec.llm import queries
from topicrec.llm.language import LanguageProfiles, learn_profiles

EXAMPLES = {
    "de": "Die Kinder spielen im Garten, während ihre Großeltern über das schöne Wetter sprechen.",
    "en": "The children are playing in the garden while their grandparents talk of the weather.",
    "ru": "Дети играют в саду, пока бабушка и дедушка говорят о хорошей погоде.",
}


def rank_ngrams(text, size):
    words = "".join(c.lower()[0] if c.isalpha() else " " for c in text).split()
    ngrams = (
        f" {w} "[i : i + n]
        for w in words
        for n in (1, 2, 3)
        for i in range(len(w) + 3 - n)
    )
    counts = Counter(ngram for ngram in ngrams if ngram != " ")
    ordered = sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))
    return {ngram: rank for rank, ngram in enumerate(ordered[:size])}


def out_of_place_distance(text, example):
    doc_ranks = rank_ngrams(text, 30)
    lang_ranks = rank_ngrams(example, 90)
    return sum(
        abs(lang_ranks[g] - r) if g in lang_ranks else 90 for g, r in doc_ranks.items()
    ) / (90 * len(doc_ranks))


def test_identifies_language_of_held_out_sample_documents(spark, corpus_dir, corpus):
    result = collect_by_id(queries.document_languages(spark, corpus_dir))
    held_out = [
        doc for doc in corpus if zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0
    ]
    assert {doc["doc_id"] for doc in held_out} == {
        i for i, row in result.items() if row.held_out
    }
    n_correct = sum(result[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out)
    assert n_correct >= 0.97 * len(held_out)
    assert len(result) == len(corpus)
    assert all(0 <= row.score <= 1 for row in result.values())


def test_distances_match_reference_implementation(spark, tmp_path):
    training_df = documents(
        spark, [*EXAMPLES.values(), "zzz", None], lang=[*EXAMPLES, None, "xx"]
    )
    learn_profiles(training_df, size=90).save(spark, f"{tmp_path}/profiles.json")
    profiles = LanguageProfiles.load(spark, f"{tmp_path}/profiles.json")
    texts = ["THEIR WEATHER!", "über die Kinder", "в хорошем саду", *EDGE_CASE_TEXTS]
    result = collect_by_id(profiles.identify(documents(spark, texts), document_size=30))
    assert [result[i].lang_pred for i in range(3)] == ["en", "de", "ru"]
    for i, text in enumerate(texts):
        if any(map(str.isalpha, text or "")):
            distance, lang = min(
                (out_of_place_distance(text, EXAMPLES[lang]), lang) for lang in EXAMPLES
            )
            assert (result[i].lang_pred, result[i].distance) == (
                lang,
                pytest.approx(distance),
            )
        else:
            assert result[i][1:3] == ("und", 0.0)


def test_breaks_language_ties_alphabetically_for_every_row(spark):
    docs = documents(spark, ["same text"] * 3, [1, 1, None], lang=["b", "a", "c"])
    assert [row[1:3] for row in learn_profiles(docs).identify(docs).collect()] == [
        ("a", 0.0)
    ] * 3


def test_language_is_undetermined_without_training_data(spark):
    empty_df = documents(spark, [], lang=[])
    profiles = learn_profiles(empty_df)
    assert profiles.identify(empty_df).isEmpty()
    assert profiles.identify(documents(spark, ["words"])).first().lang_pred == "und"
