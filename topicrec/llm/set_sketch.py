"""SetSketch (Ertl, 2021): a mergeable set sketch for LSH banding and similarity estimation.

Each element generates an exponentially distributed value per register. A register stores the
minimum, quantized to an integer power of ``BASE``; a larger register means a smaller minimum.
The probability that two sets have the same register value approximates their Jaccard similarity.
"""

import numpy as np

from topicrec.llm.characters import GOLDEN_GAMMA, Sequences, mix64

N_REGISTERS = 256
REGISTER_DTYPE = np.dtype("<u2")
# With this base and rate, 16-bit registers support cardinalities from 1 to 10**18.
BASE = 1.001
RATE = 20


def sketch(sets: Sequences) -> np.ndarray:
    """Compute one row of registers per set of 64-bit hashes. Empty sets produce all zeros.

    Each element generates ascending values with exponential spacings and assigns each to a random
    register. It stops once it can no longer lower any minimum, so elements of a large set need only
    one draw.
    """
    minima = np.full((len(sets.sizes), N_REGISTERS), np.inf)
    elements, set_ids = sets.values, sets.owners()
    last_values, n_drawn = np.zeros(len(elements)), 0
    while len(elements):
        draws = np.arange(n_drawn, n_drawn + 1 + n_drawn // 3, dtype=np.uint64) + 1
        bits = mix64(elements + draws[:, None] * GOLDEN_GAMMA)
        spacings = -np.log(((bits >> 11).view(np.int64) + 0.5) * 2.0**-53)
        values = last_values + spacings.cumsum(axis=0)
        register_indices = set_ids * N_REGISTERS + (bits & (N_REGISTERS - 1)).view(
            np.int64
        )
        np.minimum.at(
            minima.reshape(-1), register_indices.reshape(-1), values.reshape(-1)
        )
        active = np.flatnonzero(values[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_values = values[-1][active]
        n_drawn += len(draws)
    exponents = np.floor(1 - np.log(minima / (N_REGISTERS * RATE)) / np.log(BASE))
    return exponents.clip(0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def band_width(similarity: float, miss_rate: float) -> int:
    """Return the largest band width with a false negative rate <= ``miss_rate`` at a similarity."""
    for width in range(N_REGISTERS, 0, -1):
        if (1 - similarity**width) ** (N_REGISTERS // width) <= miss_rate:
            return width
    raise ValueError(
        f"{N_REGISTERS} registers cannot find pairs of similarity {similarity}"
    )


def bands(sketches: np.ndarray, width: int) -> np.ndarray:
    """Hash each sketch in bands of ``width`` registers, salted by register position."""
    n_bands = N_REGISTERS // width
    salts = np.arange(1, n_bands * width + 1, dtype=np.uint64) << 16
    hashes = mix64(sketches[:, : len(salts)] + salts)
    return hashes.reshape(len(sketches), n_bands, width).sum(axis=2).view(np.int64)


class JointEstimate:
    """Estimates the Jaccard similarity between a query set and candidate sets from their sketches.

    Counts the registers where the query is greater than, less than or equal to each candidate.
    Given the set sizes, the probabilities of these three outcomes depend only on the similarity.
    The formulas assume a base close to 1.
    """

    def __init__(
        self, query: np.ndarray, size: int, candidates: np.ndarray, sizes: np.ndarray
    ) -> None:
        self._larger = np.count_nonzero(query > candidates, axis=1)
        self._smaller = np.count_nonzero(query < candidates, axis=1)
        self._own_share = size / (size + sizes)
        self._other_share = sizes / (size + sizes)
        self._at_most = np.minimum(size, sizes) / np.maximum(size, sizes)

    def similarity(self) -> np.ndarray:
        """Return the maximum likelihood estimate of each Jaccard similarity."""
        u, v = self._own_share, self._other_share
        u_term = u * u * (N_REGISTERS - self._larger)
        v_term = v * v * (N_REGISTERS - self._smaller)
        root = np.sqrt(
            (u_term - v_term) ** 2 + 4 * self._larger * self._smaller * (u * v) ** 2
        )
        return (u_term + v_term - root) / (2 * N_REGISTERS * u * v)

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of ``similarity`` given the observed register counts."""
        u, v = self._own_share, self._other_share
        outcomes = (
            (self._larger, u - v * similarity),
            (self._smaller, v - u * similarity),
            (N_REGISTERS - self._larger - self._smaller, similarity),
        )
        return sum(count * np.log(np.maximum(prob, 1e-300)) for count, prob in outcomes)

    def may_reach(self, threshold: float, miss_rate: float) -> np.ndarray:
        """Check whether the set sizes and likelihood ratio allow a similarity of ``threshold``."""
        mle = self.similarity()
        log_ratio = self.log_likelihood(threshold) - self.log_likelihood(mle)
        return (self._at_most >= threshold) & (
            (mle >= threshold) | (log_ratio >= np.log(miss_rate))
        )
