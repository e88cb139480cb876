"""Shingle sets, their MinHash bands, and odd sketches of the MinHash samples.

An odd sketch (Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities using Odd Sketches", 2014)
flips one bit of a bitmap for each sample. Samples that two documents share cancel when the bitmaps are XORed, so all
bits go to measuring the few that differ: 128 bytes estimate a high similarity nearly as well as 384 whole samples.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash

SKETCH_WORDS = 16
SKETCH_BITS = 64 * SKETCH_WORDS
MISS_PROBABILITY = 1e-5
SKETCH_SIGMAS = 5
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_STEP = 512


def _mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser, a bijection that spreads every bit over the whole word."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class MinHashScheme:
    """Documents are linked if their sets of ``shingle_words``-word shingles share ``percent`` of their union.

    Words end at ASCII white space, and A to Z are lower-cased. With the default 64 ``bands`` of 6 ``rows``, a pair at
    exactly 80 percent is overlooked less than once in 100,000 times, and one at 85 percent once in a billion. Lower
    thresholds need fewer rows.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 64
    rows: int = 6

    def shingles(self, text: bytes | None) -> np.ndarray:
        """The sorted 64-bit hashes of the distinct shingles. A shorter text is one shingle; one without words, none."""
        words = np.fromiter(
            map(xxhash.xxh3_64_intdigest, (text or b"").lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(words))
        hashes = words[: len(words) - width + 1]
        for offset in range(1, width):
            hashes = hashes * _GOLDEN_GAMMA + words[offset : offset + len(hashes)]
        hashes = np.sort(_mix64(hashes))
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def samples(self, shingles: np.ndarray) -> np.ndarray:
        """The least value of the set under each of ``bands * rows`` permutations."""
        least = np.full(self.bands * self.rows, 0xFFFFFFFF, np.uint32)
        values = shingles.astype(np.uint32)[:, None] | 1
        for start in range(0, len(values), _SHINGLES_PER_STEP):
            np.minimum(
                least,
                (values[start : start + _SHINGLES_PER_STEP] * self._multipliers).min(
                    axis=0
                ),
                out=least,
            )
        return least

    def summaries(self, samples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The band keys and the odd sketch of each row of samples, both as 64-bit integers."""
        tagged = _mix64(np.arange(samples.shape[1], dtype=np.uint64) << 32 | samples)
        keys = tagged.reshape(-1, self.bands, self.rows).sum(axis=2)
        parities = np.zeros((len(samples), SKETCH_BITS), np.uint8)
        np.bitwise_xor.at(
            parities,
            (np.arange(len(samples))[:, None], (tagged % SKETCH_BITS).astype(np.intp)),
            1,
        )
        return keys.view(np.int64), np.packbits(parities, axis=1).view(np.int64)

    def is_link(self, shared, size, other_size):
        """Whether sets of these sizes are similar enough. Works alike on numbers, arrays and columns."""
        return 100 * shared >= self.percent * (size + other_size - shared)

    @cached_property
    def max_sketch_distance(self) -> float:
        """How many bits the sketches of a linked pair can differ in: the mean at the threshold and five deviations."""
        similarity = self.percent / 100
        samples = self.bands * self.rows
        flips = 2 * samples * (1 - similarity)
        slope = math.exp(-2 * flips / SKETCH_BITS)
        from_folding = SKETCH_BITS / 4 * (1 - slope**2) - flips * slope**2
        from_sampling = 2 * flips * similarity * slope**2
        return SKETCH_BITS / 2 * (1 - slope) + SKETCH_SIGMAS * math.sqrt(
            from_folding + from_sampling
        )

    @cached_property
    def spare_bands(self) -> int:
        """A linked pair shares more bands than this, except with ``MISS_PROBABILITY``."""
        agrees = (self.percent / 100) ** self.rows
        missed = 0.0
        for shared in range(self.bands):
            missed += (
                math.comb(self.bands, shared)
                * agrees**shared
                * (1 - agrees) ** (self.bands - shared)
            )
            if missed > MISS_PROBABILITY:
                return max(shared - 1, 0)
        return self.bands - 1

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            _mix64(
                np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
                * _GOLDEN_GAMMA
            ).astype(np.uint32)
            | 1
        )
