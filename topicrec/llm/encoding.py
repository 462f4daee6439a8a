"""Encode texts as token ids using the ``tokenizers`` library."""

import json
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from topicrec.llm.batches import release_memory
from topicrec.llm.characters import Sequences, concat_ranges
from topicrec.llm.pieces import SPACE, split_into_words, sum_per_text

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_WORDS_PER_CALL = 200
# Size limit for cached words. Their token ids use about the same amount of additional memory.
_REMEMBERED_BYTES = 8 << 20


class Encoder:
    """A tokenizer loaded from a local file on the driver and serialized to tasks.

    Token ids match ``Tokenizer.encode`` without added special tokens, padding or truncation.
    A byte-level tokenizer always splits at the space before a word, so each distinct word is
    encoded once and cached; other tokenizers encode whole texts. With ``plain_specials``, special
    token strings in the input are encoded as ordinary text.
    """

    def __init__(self, path: str, plain_specials: bool = False) -> None:
        self._plain_specials = plain_specials
        definition = json.loads(Path(path).read_text(encoding="utf-8"))
        self._definition = json.dumps(
            definition | {"truncation": None, "padding": None}
        )
        self._by_words = _is_plain_byte_level_bpe(definition)
        self.vocab_size = (
            max(Tokenizer.from_str(self._definition).get_vocab().values()) + 1
        )
        self._known = pa.array([], pa.large_string())
        self._known_ids = Sequences(np.empty(0, np.uint32), np.zeros(1, np.intp))

    def encode(self, texts: list[str]) -> Sequences:
        """Return the token ids for each text."""
        if not self._by_words:
            return self._encode_each(texts)
        words = split_into_words(texts, _find_word_boundaries)
        cache_indices = self._remember(words.distinct)
        release_memory()
        starts = self._known_ids.bounds[cache_indices]
        token_counts = self._known_ids.bounds[cache_indices + 1] - starts
        ids = self._known_ids.values[
            concat_ranges(starts[words.texts.values], token_counts[words.texts.values])
        ]
        return Sequences(
            ids, np.append(0, np.cumsum(sum_per_text(words, token_counts)))
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._plain_specials
        return tokenizer

    @cached_property
    def _bytes_per_id(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        byte_lengths = np.zeros(self.vocab_size, np.intp)
        byte_lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return byte_lengths

    def _encode_each(self, texts: list[str]) -> Sequences:
        encode = self._tokenizer.encode_batch_fast
        ids = [encode([text], add_special_tokens=False)[0].ids for text in texts]
        return Sequences(
            np.fromiter(chain(*ids), np.uint32), np.cumsum([0, *map(len, ids)])
        )

    def _make_room(self) -> None:
        """Trim the cache, evicting the newest words because frequent words tend to appear early."""
        while self._known.nbytes > _REMEMBERED_BYTES:
            n_retained, (ids, offsets) = len(self._known) * 3 // 4, self._known_ids
            self._known = self._known[:n_retained]
            self._known_ids = Sequences(
                ids[: offsets[n_retained]], offsets[: n_retained + 1]
            )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, then return each word's cache index."""
        self._make_room()
        word_indices = pc.index_in(self._known, words).fill_null(len(words)).to_numpy()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[word_indices] = np.arange(len(word_indices))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        cached_ids = self._known_ids
        new_ids = self._encode_words(words.take(cache_misses))
        self._known = pa.concat_arrays([self._known, words.take(cache_misses)])
        self._known_ids = Sequences(
            np.append(cached_ids.values, new_ids.values),
            np.append(cached_ids.bounds, len(cached_ids.values) + new_ids.bounds[1:]),
        )
        return cache_indices[:-1]

    def _encode_words(self, words: pa.Array) -> Sequences:
        """Encode words in batches, then split the ids by word using each token's byte length."""
        strings = words.to_pylist()
        offsets = np.append(0, np.cumsum(pc.binary_length(words).to_numpy()))
        data = np.frombuffer("".join(strings).encode(), np.uint8)
        continues_batch = np.isin(offsets[:-1], _find_word_boundaries(data)) & (
            np.diff(offsets) > 1
        )
        continues_batch[::_WORDS_PER_CALL] = False
        batch_ranges = pairwise([*np.flatnonzero(~continues_batch), len(strings)])
        ids = self._encode_each(
            ["".join(strings[start:end]) for start, end in batch_ranges]
        ).values
        return Sequences(
            ids, np.append(0, np.cumsum(self._bytes_per_id[ids])).searchsorted(offsets)
        )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    space_indices = np.flatnonzero(data[:-1] == SPACE)
    next_bytes = data[space_indices + 1]
    return space_indices[
        (next_bytes > SPACE) & ~np.isin(next_bytes, _UNICODE_SPACE_LEAD_BYTES)
    ]


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, with one byte per token character."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    plain_added_tokens = all(
        token["content"].isascii()
        and len(token["content"].split()) == 1
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in definition.get("added_tokens", [])
    )
    return (
        plain_added_tokens
        and not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
    )
