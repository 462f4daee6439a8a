"""Language-agnostic, document-level features for separating prose from low-quality text."""

import unicodedata

import numpy as np

from topicrec.llm.characters import (
    WHITESPACE,
    to_code_points,
    hash_whitespace_tokens,
    translate,
)

CHARACTER_KINDS = (
    "small_letters",
    "capitals",
    "digits",
    "spaces",
    "line_ends",
    "stops",
    "commas",
    "exclamations",
    "symbols",
)
FEATURES = (
    *CHARACTER_KINDS,
    "log_words",
    "words_as_before",
    "repeated_word_pairs",
    "repeated_phrases",
)
_CHARACTERS_BY_KIND = {
    "line_ends": "\n",
    "spaces": WHITESPACE,
    "stops": ".?",
    "commas": ",;:",
    "exclamations": "!",
}


def measure(texts: list[str]) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text. All except ``log_words`` are ratios."""
    characters = to_code_points(texts)
    n_kinds = len(CHARACTER_KINDS)
    bin_indices = (
        characters.owners() * n_kinds
        + translate(characters, _classify_character).values
    )
    kind_counts = np.bincount(bin_indices, minlength=len(texts) * n_kinds).reshape(
        -1, n_kinds
    )

    words = hash_whitespace_tokens(characters)
    matches_previous = np.append(words.values == np.roll(words.values, 1), False)
    matches_previous[words.bounds] = False
    repeats = [words.where(matches_previous[:-1]).sizes]
    repeats += [
        ngrams.sizes - ngrams.distinct().sizes for ngrams in map(words.shingles, (2, 5))
    ]
    ratios = np.column_stack(repeats) / np.maximum(words.sizes, 1)[:, None]
    return np.column_stack(
        [kind_counts / characters.sizes[:, None], np.log1p(words.sizes), ratios]
    )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category in ("Lu", "Lt"):
        kind = "capitals"
    elif category[0] in "LM":
        kind = "small_letters"
    elif category[0] == "N":
        kind = "digits"
    else:
        kind = next(
            (name for name, chars in _CHARACTERS_BY_KIND.items() if character in chars),
            "symbols",
        )
    return CHARACTER_KINDS.index(kind)
