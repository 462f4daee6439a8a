"""Pre-tokenize texts at boundaries no token crosses, so each distinct word is tokenized once."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from topicrec.llm.characters import Sequences

# Larger slices deduplicate more words but use more memory.
SLICE_BYTES = 2 << 20
SPACE = 0x20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: the ``distinct`` words, and each text as indices into them."""

    distinct: pa.Array
    texts: Sequences


def split_into_words(
    texts: list[str], find_splits: Callable[[np.ndarray], np.ndarray]
) -> TokenizedTexts:
    """Split texts at the UTF-8 byte offsets returned by ``find_splits``, preserving every byte."""
    utf8_texts = [text.encode() for text in texts]
    data = b"".join(utf8_texts)
    text_offsets = np.cumsum([0, *map(len, utf8_texts)])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[find_splits(np.frombuffer(data, np.uint8))] = True
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    encoded = words.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        Sequences(encoded.indices.to_numpy(), word_offsets.searchsorted(text_offsets)),
    )


def sum_per_text(words: TokenizedTexts, values: np.ndarray) -> np.ndarray:
    """Sum ``values`` over the words of each text, given one value per distinct word."""
    return np.diff(
        np.append(0, np.cumsum(values[words.texts.values]))[words.texts.bounds]
    )
