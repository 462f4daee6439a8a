"""Count the tokens of a unigram tokenizer (Kudo, 2018) without materializing them.

An Aho-Corasick automaton yields vocabulary matches ordered by end position. The Viterbi recursion
then tracks only the best score and token count per position, with no lattice or backtracking.
"""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property, lru_cache
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import sentencepiece
from pyspark.sql import DataFrame

from topicrec.llm.batches import Columns, map_texts
from topicrec.llm.pieces import SLICE_BYTES, SPACE, split_into_words, sum_per_text

# The symbol that represents a space in vocabularies.
SPACE_MARK = "▁"
# Subtracted from the lowest piece score to get the score of an unknown character.
UNKNOWN_PENALTY = 10.0
_WORD_CACHE_SIZE = 300_000


@dataclass(frozen=True)
class UnigramVocabulary:
    """A vocabulary of pieces and their ``scores``. Segmentation maximizes the total score.

    With ``byte_fallback``, an unknown character counts as one token per UTF-8 byte. Otherwise, each
    run of unknown characters counts as one token.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramVocabulary":
        """Load the non-special pieces and their scores from a local SentencePiece model file."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = range(model.get_piece_size())
        regular_ids = [i for i in ids if not any(check(i) for check in special_checks)]
        scores = {model.id_to_piece(i): model.get_score(i) for i in regular_ids}
        return cls(scores, byte_fallback=any(map(model.is_byte, ids)))

    @classmethod
    def from_tokenizer_json(cls, path: str) -> "UnigramVocabulary":
        """Load a Unigram vocabulary from a local JSON file saved by the tokenizers library."""
        model = json.loads(Path(path).read_text(encoding="utf-8"))["model"]
        if model["type"] != "Unigram":
            raise ValueError(
                f"{path} holds a {model['type']} model, which has no scores"
            )
        return cls(dict(model["vocab"]), model.get("byte_fallback", False))


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return doc_id, n_bytes and n_tokens for each row. Null and empty texts have no tokens.

    Texts are prefixed with a space but not otherwise normalized. Ties between segmentations are
    broken by the longest final piece, as in SentencePiece and the tokenizers library.
    """
    if not vocabulary.scores:
        raise ValueError("The vocabulary is empty")
    counter = _TokenCounter(vocabulary)
    return map_texts(
        docs, counter.count, "n_bytes bigint, n_tokens bigint", max_bytes=SLICE_BYTES
    )


class _TokenCounter:
    """Counts tokens using an automaton that is built lazily on the executor."""

    def __init__(self, vocabulary: UnigramVocabulary) -> None:
        self._scores = {
            p.replace(SPACE_MARK, " "): s for p, s in vocabulary.scores.items()
        }
        self._byte_fallback = vocabulary.byte_fallback
        self._unknown_score = min(self._scores.values()) - UNKNOWN_PENALTY
        self._alphabet = {piece for piece in self._scores if len(piece) == 1}
        has_inner_spaces = any(" " in piece.lstrip(" ") for piece in self._scores)
        self._tokens_span_words = has_inner_spaces or " " not in self._alphabet

    def count(self, texts: list[str]) -> Columns:
        prefixed_texts = [
            f" {text.replace(SPACE_MARK, ' ')}" if text else "" for text in texts
        ]
        words = split_into_words(prefixed_texts, self._word_starts)
        counts = np.fromiter(
            map(self._count_word, words.distinct.to_pylist()), np.int64
        )
        n_bytes = [len(text.encode()) for text in texts]
        return {"n_bytes": n_bytes, "n_tokens": sum_per_text(words, counts)}

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        if self._tokens_span_words:
            return np.empty(0, np.intp)
        return 1 + np.flatnonzero((data[1:] == SPACE) & (data[:-1] != SPACE))

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            automaton.add_word(piece, (len(piece), score))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _count_word(self) -> Callable[[str], int]:
        cached_viterbi = lru_cache(_WORD_CACHE_SIZE)(self._viterbi)
        return lambda word: (
            cached_viterbi(word) if len(word) <= 32 else self._viterbi(word)
        )

    def _viterbi(self, word: str) -> int:
        """Return the token count of the highest-scoring segmentation.

        Matches are ordered by end position, longest first, and ties keep the earlier match.
        """
        matches = self._automaton.iter(word)
        if not self._alphabet.issuperset(word):
            unknown = [
                (end, (1, None))
                for end, c in enumerate(word)
                if c not in self._alphabet
            ]
            matches = sorted([*matches, *unknown], key=lambda match: match[0])
        # Entry i tracks the best segmentation through character i; entry -1 is the base case.
        best = [-inf] * len(word) + [0.0]
        counts = [0] * (len(word) + 1)
        last_unknown = None
        for end, (length, score) in matches:
            if score is not None:
                if (score := score + best[end - length]) > best[end]:
                    best[end], counts[end] = score, counts[end - length] + 1
            elif (score := self._unknown_score + best[end - 1]) > best[end]:
                n_bytes = len(word[end].replace(" ", SPACE_MARK).encode())
                cost = n_bytes if self._byte_fallback else last_unknown != end - 1
                best[end], counts[end], last_unknown = (
                    score,
                    counts[end - 1] + cost,
                    end,
                )
        return counts[len(word) - 1]
