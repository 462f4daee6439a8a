"""Lempel-Ziv phrase fingerprints (Raff and Nicholas, 2017).

Texts are parsed with LZ78: each phrase is the shortest next substring not yet in the dictionary.
Texts that compress well together share many phrases, so the Jaccard similarity of their
dictionaries is a proxy for compression distance. That similarity is estimated from fingerprints:
bottom-k sketches of the 32-bit phrase hashes, sorted in ascending order and Base64-encoded.
"""

from base64 import b64decode, b64encode
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicrec.llm.batches import map_rows

# Gives a similarity estimation error of about 0.03.
SIGNATURE_SIZE = 256
_HASH_DTYPE = np.dtype("<u4")


def fingerprint_texts(
    docs: DataFrame,
    compare_with: Sequence[str] = (),
    keep: Sequence[str] = ("doc_id",),
    size: int = SIGNATURE_SIZE,
) -> DataFrame:
    """Return the ``keep`` columns and the text's ``fingerprint`` for each row.

    Each text column ``c`` in ``compare_with`` adds ``c_fingerprint`` and ``near_c``, its
    ``fingerprint_similarity`` to ``text``. Identical texts have identical fingerprints, and a null
    or empty text yields the empty string. Requires no shuffle.
    """
    n_keep_cols = len(keep)

    def fingerprint_rows(rows: Iterator[Any]) -> Iterator[tuple]:
        # Cache signatures because compared texts tend to repeat in nearby rows.
        get_signature = lru_cache(16)(partial(_compute_signature, size=size))
        for row in rows:
            signature, *other_signatures = map(get_signature, row[n_keep_cols:])
            fingerprints = (
                b64encode(hashes).decode() for hashes in (signature, *other_signatures)
            )
            yield *row[:n_keep_cols], *fingerprints, *(
                _estimate_jaccard(signature, other, size) for other in other_signatures
            )

    added_fields = [
        "fingerprint string",
        *(f"`{name}_fingerprint` string" for name in compare_with),
        *(f"`near_{name}` double" for name in compare_with),
    ]
    input_df = docs.select(
        *keep, *(F.col(name).cast("binary") for name in ("text", *compare_with))
    )
    schema = StructType(
        [
            *input_df.schema.fields[:n_keep_cols],
            *StructType.fromDDL(", ".join(added_fields)),
        ]
    )
    return map_rows(
        input_df.toDF(*(f"c{i}" for i in range(len(input_df.columns)))),
        fingerprint_rows,
        schema,
    )


def fingerprint_similarity(
    first: Column | str, second: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate Jaccard similarity (0 to 1) from two stored fingerprints of the given ``size``.

    The result is exact if the texts have at most ``size`` distinct phrases combined. Two empty
    texts have similarity 1, and a null fingerprint is treated as that of an empty text.
    """

    def decode_signatures(fingerprints: pa.Array) -> list[np.ndarray]:
        return [
            np.frombuffer(b64decode(encoded or ""), _HASH_DTYPE)
            for encoded in fingerprints.to_pylist()
        ]

    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        similarities = map(
            partial(_estimate_jaccard, size=size),
            decode_signatures(left),
            decode_signatures(right),
        )
        return pa.array(similarities, pa.float64())

    return compare(first, second)


def extract_lz78_phrases(text: str) -> set[str]:
    """Return the phrases in the text's LZ78 dictionary."""
    dictionary, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = ""
    return dictionary


def _compute_signature(text: bytes | None, size: int) -> np.ndarray:
    phrases = extract_lz78_phrases((text or b"").decode(errors="replace"))
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, map(str.encode, phrases)), _HASH_DTYPE, len(phrases)
    )
    return _deduplicate_hashes(hashes)[0][:size]


def _estimate_jaccard(first: np.ndarray, second: np.ndarray, size: int) -> float:
    """Estimate Jaccard similarity from two bottom-k signatures.

    The union's smallest hashes form a random sample whose membership in each set can be determined
    from the signatures alone.
    """
    is_shared = _deduplicate_hashes(np.concatenate([first, second]))[1][:size]
    return np.count_nonzero(is_shared) / len(is_shared) if len(is_shared) else 1.0


def _deduplicate_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and a duplicate flag for each. Sorts the input in place."""
    hashes.sort()
    equals_previous = np.zeros(len(hashes) + 1, bool)
    equals_previous[1:-1] = hashes[1:] == hashes[:-1]
    is_first = ~equals_previous[:-1]
    return hashes[is_first], equals_previous[1:][is_first]
