"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams (n = 1 to 3) by descending frequency, with ties
broken deterministically. Text is lowercased, and each run of non-letters becomes a single space.
Each document is assigned the language whose profile has the smallest out-of-place distance to it.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicrec.llm.batches import Columns, map_texts, iter_text_slices
from topicrec.llm.characters import Sequences, to_code_points, translate
from topicrec.operators.ranking import get_top_n_per_group
from topicrec.sources import files

UNDETERMINED = "und"
# Capped because the profiles are collected to the driver and sent to every task.
MAX_LANGUAGES = 1_000
_BLANK = ord(" ")
_BITS_PER_CHARACTER = 21


@dataclass(frozen=True)
class LanguageProfiles:
    """Up to ``size`` n-grams per language, packed into integers and ordered by rank."""

    ngrams: Mapping[str, Sequence[int]]
    size: int

    def identify(self, docs: DataFrame, document_size: int = 400) -> DataFrame:
        """Predict each row's language, returning doc_id, lang_pred, score and distance.

        ``distance`` is the mean rank displacement of the document's ``document_size`` most frequent
        n-grams, normalized by the penalty for a missing n-gram. ``score`` is the relative margin
        over the second-best language. Ties score 0 and resolve to the first language by name. A
        text without letters is labelled ``und`` with score 0, as is every text if there are no
        profiles.
        """
        classifier = _LanguageClassifier(self.ngrams, self.size, document_size)
        return map_texts(
            docs, classifier.identify, "lang_pred string, score double, distance double"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the profiles to a new JSON file."""
        files.write_json(spark, path, {"ngrams": dict(self.ngrams), "size": self.size})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageProfiles":
        """Load profiles written by ``save``."""
        return cls(**files.read_json(spark, path))


def learn_profiles(docs: DataFrame, size: int = 2_000) -> LanguageProfiles:
    """Build n-gram profiles from (text, lang) rows, counting duplicates and skipping null langs."""
    labelled = docs.select("lang", "text").where(F.col("lang").isNotNull())
    partial_counts = labelled.mapInArrow(
        _count_ngrams_per_language, "lang string, ngram bigint, n bigint"
    )
    counts = partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    ranked = get_top_n_per_group(counts, ["lang"], [F.desc("n"), "ngram"], size)
    ngrams_by_rank = F.sort_array(F.collect_list(F.struct("rank", "ngram")))["ngram"]
    profiles = (
        ranked.groupBy("lang")
        .agg(ngrams_by_rank)
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"At most {MAX_LANGUAGES} languages can be told apart")
    return LanguageProfiles(dict(profiles), size)


def _normalize_texts(texts: list[str]) -> Sequences:
    """Return the code points of each text's lowercased words, with one space after each word."""

    def normalize_character(character: str) -> int:
        return ord(character.lower()[0]) if character.isalpha() else _BLANK

    normalized = translate(to_code_points(texts), normalize_character)
    is_letter = normalized.values != _BLANK
    return normalized.where(is_letter | np.roll(is_letter, 1))


def _count_ngrams(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and their counts. N-grams never span multiple words."""
    padded = np.append(_BLANK, code_points)
    bigrams = padded[:-1] << _BITS_PER_CHARACTER | code_points
    trigrams = bigrams[:-1] << _BITS_PER_CHARACTER | code_points[1:]
    is_letter = code_points != _BLANK
    ngrams = np.concatenate([code_points[is_letter], bigrams, trigrams[is_letter[:-1]]])
    return np.unique(ngrams, return_counts=True)


def _count_ngrams_per_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            slices = iter_text_slices(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            )
            partial_counts = np.hstack(
                [_count_ngrams(_normalize_texts(texts).values) for _, texts in slices]
            )
            ngrams, inverse_indices = np.unique(partial_counts[0], return_inverse=True)
            counts = np.bincount(inverse_indices, partial_counts[1]).astype(np.int64)
            langs = pa.repeat(lang, len(ngrams))
            yield pa.record_batch({"lang": langs, "ngram": ngrams, "n": counts})


class _LanguageClassifier:
    """Classifier backed by a rank matrix with a row per known n-gram and a column per language."""

    def __init__(
        self, profiles: Mapping[str, Sequence[int]], size: int, document_size: int
    ) -> None:
        self._languages = sorted(profiles)
        self._penalty = size
        self._document_size = document_size
        vocabulary = {ngram for ngrams in profiles.values() for ngram in ngrams}
        # The last row is a sentinel for out-of-vocabulary n-grams.
        self._ngrams = np.array([*sorted(vocabulary), np.iinfo(np.int64).max])
        missing_rank = size + document_size
        shape = len(self._ngrams), len(self._languages)
        self._ranks = np.full(shape, missing_rank, np.min_scalar_type(missing_rank))
        for column, language in enumerate(self._languages):
            rows = self._ngrams.searchsorted(profiles[language])
            self._ranks[rows, column] = np.arange(len(rows))

    def identify(self, texts: list[str]) -> Columns:
        predictions = zip(
            *map(self._closest, _normalize_texts(texts).split()), strict=True
        )
        return dict(zip(("lang_pred", "score", "distance"), predictions, strict=True))

    def _closest(self, code_points: np.ndarray) -> tuple[str, float, float]:
        if not len(code_points) or not self._languages:
            return UNDETERMINED, 0.0, 1.0
        ngrams, counts = _count_ngrams(code_points)
        profile = ngrams[np.argsort(-counts, kind="stable")[: self._document_size]]
        rows = self._ngrams.searchsorted(profile)
        ranks = self._ranks[np.where(self._ngrams[rows] == profile, rows, -1)]
        rank_displacements = np.minimum(
            np.abs(ranks.T - np.arange(len(profile))), self._penalty
        )
        distances = rank_displacements.sum(axis=1) / (len(profile) * self._penalty)
        best, second_best = sorted([*distances.tolist(), 1.0])[:2]
        return (
            self._languages[distances.argmin()],
            1 - best / second_best if second_best else 0.0,
            best,
        )
