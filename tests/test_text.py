import unicodedata
from collections import Counter
from functools import partial

import pytest

from tests.helpers import create_df, collect_sorted_rows, collect_sql_rows
from tests.korean_sentences import NOUNS_BY_SENTENCE
from tests.shops import LANGUAGE
from topicrec.functions.hangul import get_stem_forms
from topicrec.operators.documents import build_corpus, build_sparse_vectors
from topicrec.operators.korean import lexicon_to_dictionary, find_korean_nouns
from topicrec.operators.korean_grammar import WORDS_SCHEMA
from topicrec.operators.text import LanguageResources, normalize, collect_ordered_terms
from topicrec.queries import text
from topicrec.queries.shop import ShopDataset
from topicrec.sources.schemas import TABLE_SCHEMAS


@pytest.fixture(scope="module")
def language(spark):
    return LanguageResources(
        *(
            create_df(spark, TABLE_SCHEMAS[name], rows)
            for name, rows in LANGUAGE.items()
        )
    )


def create_texts_df(spark, *texts):
    rows = [(index, index, text) for index, text in enumerate(texts)]
    return create_df(spark, "record_id bigint, item_id bigint, text string", rows)


def collect_nouns(spark, find_nouns, *texts):
    df = create_texts_df(spark, *texts)
    return [
        terms
        for _, _, terms in collect_sorted_rows(
            collect_ordered_terms(df, find_nouns(df))
        )
    ]


@pytest.mark.parametrize("per_pass", [1, 5, 1000])
def test_normalize_applies_literal_rules_in_order(spark, language, per_pass):
    normalized_df = normalize(
        create_texts_df(spark, "A&LT;b&gt;B (.*) (x) 햇다"), language.rules, per_pass
    )
    assert normalized_df.first().text == "ab \\1$ (x) 했다"


def test_lexicon_lookup_takes_precedence_over_longest_suffix_match(spark, language):
    nouns = collect_nouns(
        spark,
        language.find_nouns,
        "철학은 지혜를 읽었다",
        "고양이 마음으로 Books 삶은",
        "",
    )
    assert nouns == [["철학", "지혜"], ["고양이", "마음", "book"], []]


def test_long_text_is_not_truncated(spark, language):
    assert collect_nouns(spark, language.find_nouns, "바다 " * 50_000 + "마지막") == [
        ["바다"] * 50_000 + ["마지막"]
    ]


def test_vocabulary_includes_unpurchased_items_and_empty_docs_get_zero_vectors(
    spark, language
):
    texts_df = create_texts_df(
        spark, "역사 역사", "철학 인생 철학 삶", "바다 인생", "Delta", "Z"
    )
    corpus = build_corpus(texts_df, language.find_nouns(texts_df))
    assert collect_sorted_rows(corpus.vocabulary.select("term_id", "term", "n")) == [
        (0, "역사", 2),
        (1, "인생", 2),
        (2, "철학", 2),
        (3, "delta", 1),
        (4, "바다", 1),
    ]
    ratings_df = create_df(
        spark, "user_id int, item_id int", [(0, 1), (0, 2), (1, 2), (1, 9), (3, 4)]
    )
    assert collect_sorted_rows(build_sparse_vectors(ratings_df, corpus)) == [
        (0, 5, [1, 2, 4], [2.0, 2.0, 1.0]),
        (1, 5, [1, 4], [1.0, 1.0]),
        (3, 5, [], []),
    ]


def test_infers_korean_noun_boundaries_from_corpus(spark):
    assert collect_nouns(
        spark,
        find_korean_nouns,
        "고양이가 바다를 보았다. 그리고 고양이는 철학을 공부했다",
        "고양이, 바다, 공부의 즐거움을 사람들에게 설명합니다",
        "Spark를 3.5 ㅋㅋㅋ",
    ) == [
        ["고양이", "바다", "고양이", "철학", "공부"],
        ["고양이", "바다", "공부", "즐거움", "사람"],
        [],
    ]


def test_normalizes_korean_text_before_noun_extraction(spark):
    # Synthetic noise: decomposed syllables, markup, a zero-width space and a misspelled ending.
    noisy_text = (
        unicodedata.normalize("NFD", "철학은")
        + " <b>지</b>혜를&lt;br&gt;인\u200b생의 노력햇다"
    )
    assert collect_nouns(spark, find_korean_nouns, noisy_text) == [
        ["철학", "지혜", "인생"]
    ]


def test_splits_rare_compound_into_frequent_nouns(spark):
    parts = "경제 경제 위기 위기 대한 대한 민국 민국"
    assert collect_nouns(
        spark, find_korean_nouns, "경제위기를 위기경제 위기경제 위기경제", parts
    )[0] == [
        "경제",
        "위기",
        *["위기경제"] * 3,
    ]


def test_splits_compounds_with_any_number_of_parts(spark):
    parts = "세계 경제 위기 오스트레일리아 " * 2
    nouns = collect_nouns(
        spark, find_korean_nouns, "세계경제위기", "오스트레일리아경제위기를", parts
    )
    assert nouns[:2] == [["세계", "경제", "위기"], ["오스트레일리아", "경제", "위기"]]


def test_noun_extraction_meets_precision_and_recall_regardless_of_duplicates(spark):
    actual = collect_nouns(spark, find_korean_nouns, *NOUNS_BY_SENTENCE)
    labels = [nouns.split() for nouns in NOUNS_BY_SENTENCE.values()]
    n_correct = sum(
        (Counter(a) & Counter(b)).total() for a, b in zip(actual, labels, strict=True)
    )
    assert n_correct >= 0.9 * sum(map(len, actual)) and n_correct >= 0.9 * sum(
        map(len, labels)
    )
    assert (
        collect_nouns(spark, find_korean_nouns, *[*NOUNS_BY_SENTENCE] * 10)
        == actual * 10
    )


@pytest.mark.parametrize(
    ("stem", "irregular", "forms"),
    [
        ("가", False, "간 갈 갑 갔"),
        ("읽", False, "읽은 읽을 읽어 읽었"),
        ("만들", False, "만드 만든 만듭 만들어"),
        ("바쁘", False, "바쁜 바빠 바빴"),
        ("배우", False, "배운 배워 배웠"),
        ("걷", True, "걸은 걸어"),
        ("돕", True, "도운 도와"),
        ("아름답", True, "아름다운 아름다웠"),
        ("짓", True, "지은 지어"),
        ("하얗", True, "하얀 하얘"),
        ("모르", True, "모른 몰라 몰랐"),
    ],
)
def test_stem_forms_include_contractions_and_irregular_conjugations(
    stem, irregular, forms
):
    assert set(forms.split()) <= {
        spelling for _, spelling in get_stem_forms(stem, irregular)
    }


def test_dictionary_disambiguates_part_of_speech(spark):
    words = [
        ("민주주의", "Noun", ""),
        ("역사", "Noun", ""),
        ("파랗다", "Adjective", "ㅎ"),
    ]
    find_nouns = partial(
        find_korean_nouns, dictionary=create_df(spark, WORDS_SCHEMA, words)
    )
    assert collect_nouns(spark, find_nouns, "파란 민주주의", "민주주의역사") == [
        ["민주주의"],
        ["민주주의", "역사"],
    ]


def test_catalogue_terms_include_dictionary_nouns_and_exclude_non_nouns(
    spark, data_root
):
    data_dir = f"{data_root}/sf0.01"
    rows = collect_sorted_rows(text.korean_catalogue_nouns(spark, data_dir))
    assert [(len(rows),)] == collect_sql_rows(
        data_dir, "SELECT count(*) FROM korean_descriptions"
    )
    term_counts = Counter(term for *_, terms in rows for term in terms)
    is_noun_sql = "SELECT word, bool_or(pos = 'Noun') FROM korean_dictionary GROUP BY 1"
    is_noun = dict(collect_sql_rows(data_dir, is_noun_sql))
    assert (
        sum(n for term, n in term_counts.items() if is_noun.get(term))
        > 0.7 * term_counts.total()
    )
    assert sum(n for term, n in term_counts.items() if not is_noun.get(term, True)) == 0


def test_korean_nouns_match_curated_terms_with_or_without_dictionary_nouns(
    spark, data_root
):
    def count_hangul_terms(rows):
        nouns = ((record_id, term) for record_id, _, terms in rows for term in terms)
        return Counter(
            (record_id, term) for record_id, term in nouns if "가" <= term[0] <= "힣"
        )

    data_dir = f"{data_root}/sf0.01"
    shop = ShopDataset(spark, data_dir)
    expected = count_hangul_terms(collect_sql_rows(data_dir, text.NOUN_TERMS_SQL))
    non_nouns_df = lexicon_to_dictionary(shop.table("lexicon").where("pos <> 'Noun'"))
    inferred_df = collect_ordered_terms(
        shop.texts(), find_korean_nouns(shop.texts(), non_nouns_df)
    )
    for result_df in (text.korean_noun_analysis(spark, data_dir), inferred_df):
        actual = count_hangul_terms(collect_sorted_rows(result_df))
        n_correct = (actual & expected).total()
        assert n_correct / actual.total() > 0.9 and n_correct / expected.total() > 0.9
