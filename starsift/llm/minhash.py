"""MinHash signatures and a sequential Bayesian test for pruning candidate pairs.

The test is BayesLSH-Lite from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for
Fast Similarity Search" (2012). Signatures store one byte per min-hash, as in Li and König,
"b-Bit Minwise Hashing" (2010), so a band of eight hashes fits in one 64-bit integer.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa

from starsift.llm.arrays import GOLDEN_RATIO_64, mix64, hash_shingles

HASHES_PER_BAND = 8
HASHES_PER_BATCH = 32

# Lower thresholds need so many eight-hash bands that signatures become larger than the text.
MIN_THRESHOLD = 0.6

# Sized so that the matrix of shingles by hash functions fits in the CPU cache.
SHINGLE_BATCH_SIZE = 256


class MinHash:
    """Hash functions and pruning cutoffs for a given Jaccard similarity threshold.

    A pair at the threshold shares no band with probability at most ``miss_probability``. A
    candidate is pruned when its posterior probability of meeting the threshold drops below
    ``miss_probability`` divided by the number of batches. The false negative rate is much lower for
    more similar pairs.
    """

    def __init__(self, shingle_words: int, threshold: float, miss_probability: float):
        if not MIN_THRESHOLD <= threshold < 1:
            raise ValueError(f"The threshold must be from {MIN_THRESHOLD} to below 1")
        if shingle_words < 1 or not 0 < miss_probability < 1:
            raise ValueError(
                "Shingles need a word, and the miss probability lies between 0 and 1"
            )
        self.shingle_words = shingle_words
        self.threshold = Fraction(str(threshold))
        self.bands = math.ceil(
            math.log(miss_probability, 1 - threshold**HASHES_PER_BAND)
        )
        n_hashes = self.bands * HASHES_PER_BAND
        seeds = mix64(np.arange(1, n_hashes + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
        self._multipliers = seeds.astype(np.uint32) | 1

        # Different min-hashes collide with probability 1/256 when reduced to one byte.
        match_rate = threshold + (1 - threshold) / 256
        batch_ends = [*range(HASHES_PER_BATCH, n_hashes, HASHES_PER_BATCH), n_hashes]
        cutoff = miss_probability / len(batch_ends)
        self.fewest_matches = {
            end: int(
                np.searchsorted(posterior_tail_probability(match_rate, end), cutoff)
            )
            for end in batch_ends
        }

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        return hash_shingles(texts, self.shingle_words).as_sets().views()

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute one row of LSH band keys per shingle set."""
        min_hashes = np.full(
            (len(shingle_sets), len(self._multipliers)), 2**32 - 1, np.uint32
        )
        for row_mins, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
                batch = shingles[start : start + SHINGLE_BATCH_SIZE, None].astype(
                    np.uint32
                )
                np.minimum(
                    row_mins, (batch * self._multipliers).min(axis=0), out=row_mins
                )
        return mix64(min_hashes.astype(np.uint64)).astype(np.uint8).view(np.int64)

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of pairs that pass every batch of hashes, pruning the rest early."""
        hashes = signatures.view(np.uint8)
        candidates = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        start = 0
        for end, min_matches in self.fewest_matches.items():
            batch = hashes[:, start:end]
            matches += (batch[left[candidates]] == batch[right[candidates]]).sum(axis=1)
            passed = matches >= min_matches
            candidates = candidates[passed]
            matches = matches[passed]
            start = end
        return candidates

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether two full shingle sets meet the Jaccard threshold, in exact arithmetic."""
        intersection = len(np.intersect1d(left, right, assume_unique=True))
        union = len(left) + len(right) - intersection
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )


def posterior_tail_probability(rate: float, n_hashes: int) -> np.ndarray:
    """Return P(true match rate >= ``rate``) for each match count from 0 to ``n_hashes``.

    Under a uniform prior this is the tail of a beta distribution, computed as a binomial sum.
    """
    matches = np.arange(n_hashes + 1)
    log_binom = np.append(
        0, np.cumsum(np.log((n_hashes + 2 - matches[1:]) / matches[1:]))
    )
    log_probs = matches * math.log(rate) + (n_hashes + 1 - matches) * math.log1p(-rate)
    return np.cumsum(np.exp(log_binom + log_probs))


def first_shared_band(
    signatures: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the key of the first matching band for each pair of rows."""
    shared_keys = np.zeros(len(left), np.int64)
    for band in np.ascontiguousarray(signatures.T)[::-1]:
        keys = band[left]
        np.copyto(shared_keys, keys, where=keys == band[right])
    return shared_keys
