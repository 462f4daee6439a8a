import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents
from topicrec.llm import pu_learning, queries
from topicrec.llm.quality import QualityModel, fit_quality
from topicrec.llm.text_statistics import FEATURES, measure


def test_text_statistics_are_independent_of_other_texts_in_batch():
    vector = measure(["Go go GO, 12!"])[0]
    features = dict(zip(FEATURES, vector, strict=True))
    assert (features["capitals"], features["digits"], features["words_as_before"]) == (
        3 / 14,
        2 / 14,
        1 / 4,
    )
    assert (measure(["go", "Go go GO, 12!", "", "12!"])[1] == vector).all()


@pytest.mark.parametrize("prior", [0.3, 0.6, 0.85])
def test_pu_learning_recovers_prior_and_labels_without_negative_examples(prior):
    rng = np.random.default_rng(8)

    def sample_features(is_positive):
        points = rng.normal(size=(len(is_positive), 4)) + 2.5 * is_positive[:, None]
        return np.column_stack([np.ones(len(points)), points])

    true_labels = rng.random(4000) < prior
    positives = sample_features(np.ones(2000, bool))
    unlabelled = sample_features(true_labels)
    estimated_prior = pu_learning.estimate_prior(positives, unlabelled)
    assert estimated_prior == pytest.approx(prior, abs=0.04)
    weights = pu_learning.minimise_risk(positives, unlabelled, estimated_prior)
    assert np.mean((sample_features(true_labels) @ weights > 0) == true_labels) > 0.96


def test_predicts_quality_labels_of_held_out_sample_documents(
    spark, corpus_dir, corpus
):
    result = collect_by_id(queries.quality_scores(spark, corpus_dir))
    assert len(result) == len(corpus)
    for doc_id, row in result.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    for quality, min_recall in ((1, 0.98), (0, 0.9)):
        rows = [
            result[label["doc_id"]] for label in labels if label["quality"] == quality
        ]
        assert (
            np.mean([row.predicted == quality for row in rows if row.held_out])
            >= min_recall
        )


def test_sampled_fit_is_deterministic_and_scores_edge_case_rows(
    spark, corpus, tmp_path
):
    texts = [doc["text"] for doc in corpus[:200]] + EDGE_CASE_TEXTS
    ids = [*range(len(texts)), 0, None]
    docs = documents(spark, texts + texts[:2], ids)
    trusted_df = docs.where("text not rlike '[!|#]' or text is null")
    model = fit_quality(docs, trusted_df, sample_size=150)
    model.save(spark, f"{tmp_path}/model.json")
    refitted_model = fit_quality(docs.repartition(3), trusted_df, sample_size=150)
    assert QualityModel.load(spark, f"{tmp_path}/model.json") == refitted_model

    rows = model.classify(docs).collect()
    assert [row.doc_id for row in rows] == ids
    assert [row.score for row in rows[200:203]] == [0.0] * 3
    assert [row.score for row in rows[-2:]] == [row.score for row in rows[:2]]
    filtered_df = model.keep_good(docs)
    assert filtered_df.columns == docs.columns
    assert [row.doc_id for row in filtered_df.collect()] == [
        row.doc_id for row in rows if row.predicted
    ]


def test_accepts_all_non_blank_texts_without_trusted_documents(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, ["!!!", ""])
    assert [
        row.predicted for row in fit_quality(docs, empty_df).classify(docs).collect()
    ] == [1, 0]
    assert fit_quality(empty_df, empty_df).classify(empty_df).isEmpty()
