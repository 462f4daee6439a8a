"""A quality classifier trained on trusted and unlabelled documents, without negative examples.

The model is linear in each text feature's deviation above or below its typical range in trusted
documents. It is fitted on two samples of bounded size and can then score the full corpus.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicrec.llm import pu_learning
from topicrec.llm.batches import Columns, build_list_array, map_texts, iter_text_slices
from topicrec.llm.text_statistics import FEATURES, measure
from topicrec.sources import files

SAMPLE_SIZE = 20_000
# Lower bound on the deviation scale, so smaller differences are never treated as outliers.
_MIN_SPREAD = 0.015


@dataclass(frozen=True)
class QualityModel:
    """Typical feature ranges, model weights and the class prior (fraction of good documents)."""

    low: list[float]
    high: list[float]
    weights: list[float]
    prior: float

    def score(self, text: Column | str = "text") -> Column:
        """Score texts from 0 to 1, where >= 0.5 is good. Null, empty and blank texts score 0."""
        low = np.array(self.low)
        high = np.array(self.high)
        weights = np.array(self.weights)

        def score_texts(texts: list[str]) -> np.ndarray:
            features = measure(texts)
            margins = (_compute_deviations(features, low, high) * weights).sum(axis=1)
            return pu_learning.sigmoid(margins) * _has_words(features)

        @F.arrow_udf("double")
        def quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                scores = [score_texts(texts) for _, texts in iter_text_slices(batch)]
                yield pa.array(np.concatenate([[], *scores]))

        return quality(text)

    def classify(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, score and predicted (1 if good, else 0) per row, including duplicates."""
        scored = docs.select("doc_id", self.score().alias("score"))
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows that ``classify`` accepts, keeping all columns. Needs no shuffle."""
        return docs.where(self.score() >= 0.5)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        files.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by ``save``."""
        return cls(**files.read_json(spark, path))


def fit_quality(
    docs: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    sample_size: int = SAMPLE_SIZE,
    seed: int = 3,
) -> QualityModel:
    """Fit a model with the doc_ids in ``trusted`` as positives and all documents as unlabelled.

    Each set is a seeded sample of at most ``sample_size`` ids, deduplicated to one row per id.
    Rows with a null id or no words are ignored. ``prior``, the fraction of good documents in
    ``docs``, is estimated if not provided. If there are no trusted documents, the model accepts
    every text with at least one word.
    """
    ids = docs.select("doc_id").where(F.col("doc_id").isNotNull()).distinct()
    trusted_ids = ids.join(trusted.select("doc_id"), "doc_id", "left_semi")
    sampled_ids = [
        population.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
        .limit(sample_size)
        .withColumn("trusted", F.lit(population is trusted_ids))
        for population in (trusted_ids, ids)
    ]
    sample = docs.select("doc_id", "text").join(
        F.broadcast(sampled_ids[0].union(sampled_ids[1])), "doc_id"
    )
    doc_features = map_texts(
        sample,
        _extract_features,
        "statistics array<double>",
        keep=["trusted", "doc_id"],
    )
    deduplicated = doc_features.groupBy("trusted", "doc_id").agg(
        F.min("statistics").alias("statistics")
    )
    table = deduplicated.toArrow().sort_by("doc_id")
    features = (
        pc.list_flatten(table["statistics"]).to_numpy().reshape(-1, len(FEATURES))
    )
    is_trusted = table["trusted"].to_numpy().astype(bool)
    has_words = _has_words(features)
    return fit_statistics(
        features[is_trusted & has_words], features[~is_trusted & has_words], prior
    )


def fit_statistics(
    trusted: np.ndarray, unlabelled: np.ndarray, prior: float | None = None
) -> QualityModel:
    """Fit a model on trusted and unlabelled feature matrices from ``text_statistics.measure``."""
    if not len(trusted) or not len(unlabelled):
        zeros = [0.0] * len(FEATURES)
        return QualityModel(zeros, zeros, [0.0, *zeros, *zeros], prior=1.0)
    low, high = np.quantile(trusted, [0.02, 0.98], axis=0)
    samples = _compute_deviations(trusted, low, high), _compute_deviations(
        unlabelled, low, high
    )
    prior = prior or pu_learning.estimate_prior(*samples)
    weights = pu_learning.minimise_risk(*samples, prior)
    return QualityModel(low.tolist(), high.tolist(), weights.tolist(), prior)


def _extract_features(texts: list[str]) -> Columns:
    return {
        "statistics": build_list_array(
            measure(texts).ravel(), np.full(len(texts), len(FEATURES))
        )
    }


def _has_words(features: np.ndarray) -> np.ndarray:
    return features[:, FEATURES.index("log_words")] > 0


def _compute_deviations(
    features: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Build the design matrix: intercept, log deviations above ``high``, then below ``low``."""
    scale = (high - low) / 4 + _MIN_SPREAD
    deviations = np.hstack([(features - high) / scale, (low - features) / scale])
    return np.column_stack(
        [np.ones(len(features)), np.log1p(np.maximum(deviations, 0))]
    )
