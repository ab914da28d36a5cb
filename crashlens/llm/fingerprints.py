"""Document fingerprints by consistent weighted sampling.

A text is a set of weighted terms: its pairs of neighbouring words and how often each
occurs. Each sample picks one term and a level of its weight, with gamma-distributed random
numbers that depend only on term and sample. Two texts share a sample with a probability equal to
their generalised Jaccard similarity: the sum of the smaller weights over that of the larger.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from crashlens.llm.common import WordCodes, window_codes

SAMPLES = 128
SLOT_BITS = 14
SLOTS = 1 << SLOT_BITS
BLOCK = 256
START = np.uint64(0x7374617274)  # stands before the first word
LOW_HALF = np.uint64(0xFFFFFFFF)


class Sampler:
    """Draws the samples of weighted terms, given as 64-bit codes.

    A term's hash for a sample picks its random numbers from ``SLOTS`` drawn ones. Their
    price for a weight is tabulated once, so a sample takes a hash, a look-up and a minimum.
    """

    def __init__(self) -> None:
        rng = np.random.default_rng(11)
        self.step, cost = rng.gamma(2, 1, SLOTS), rng.gamma(2, 1, SLOTS)
        self.shift, self.log_cost = rng.uniform(0, 1, SLOTS), np.log(cost)
        self.seeds = rng.integers(1, 2**64 - 1, SAMPLES, np.uint64)
        self.prices = lru_cache(64)(self._prices)

    def _prices(self, weight: int) -> np.ndarray:
        """Each slot's price for a weight, in the upper half of numbers that sort like the prices."""
        level = np.floor(np.log(weight) / self.step + self.shift)
        bits = (self.log_cost - self.step * (level - self.shift + 1)).astype(np.float32).view(np.uint32)
        ordered = np.where(bits >> 31 == 1, ~bits, bits | np.uint32(1 << 31))
        return ordered.astype(np.uint64) << np.uint64(32)

    def __call__(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """16 bits of each sample; without terms all are 0."""
        if not len(terms):
            return np.zeros(SAMPLES, np.uint16)
        least = np.full(SAMPLES, 2**64 - 1, np.uint64)
        for weight in np.unique(weights):
            prices, alike = self.prices(int(weight)), terms[weights == weight]
            for start in range(0, len(alike), BLOCK):
                mixed = alike[start:start + BLOCK, None] ^ self.seeds
                mixed *= np.uint64(0xBF58476D1CE4E5B9)
                priced = prices.take((mixed >> np.uint64(64 - SLOT_BITS)).view(np.int64), mode="wrap")
                mixed &= LOW_HALF
                priced |= mixed
                np.minimum(least, priced.min(axis=0), out=least)
        least = (least ^ (least >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        return (least >> np.uint64(48)).astype(np.uint16)


def weighted_terms(text: str, codes: WordCodes) -> tuple[np.ndarray, np.ndarray]:
    """The codes of a text's word pairs and their counts. The first word is paired with the text's start."""
    words = codes.of(text.encode())
    if not len(words):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.unique(window_codes(np.concatenate([[START], words]), 2), return_counts=True)


@lru_cache(1)
def _tools() -> tuple[WordCodes, Sampler]:
    return WordCodes(), Sampler()


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Four hexadecimal digits for each of the samples of a whole text.

    Equal texts have equal fingerprints. Null counts as empty, and all texts without words
    share one fingerprint.
    """
    codes, sample = _tools()
    return pa.array([sample(*weighted_terms(text.as_py() or "", codes)).astype(">u2").tobytes().hex() for text in texts], pa.string())


@F.arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """The share of equal samples of two fingerprint columns, which estimates their texts' similarity (0 to 1).

    Null if either is null.
    """
    known = pc.and_(a.is_valid(), b.is_valid())
    left, right = (np.frombuffer("".join(v.filter(known).to_pylist()).encode(), "S4").reshape(-1, SAMPLES) for v in (a, b))
    out = np.full(len(a), np.nan)
    out[known.to_numpy(zero_copy_only=False)] = (left == right).mean(axis=1)
    return pa.array(out, from_pandas=True)
