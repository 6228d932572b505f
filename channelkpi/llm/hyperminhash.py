"""The HyperMinHash sketch, from Yu and Weber, "HyperMinHash: MinHash in LogLog space" (2017).

The leading bits of a hash select its bucket. For the minimum hash in each bucket, a 16-bit register
stores the leading-zero count and the ten bits after the first set bit. Empty buckets are filled
from non-empty ones, as in Shrivastava, "Optimal densification for fast and accurate minwise
hashing" (2017), so that LSH banding also works for short texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from channelkpi.llm.shingles import mix_hash64

REGISTER_DTYPE = np.dtype("<u2")

# Register layout, most significant bit first: empty-bucket flag, leading-zero count, mantissa.
EMPTY_REGISTER = 1 << 15
MAX_LEADING_ZEROS = 31
MANTISSA_BITS = 10

# A pair is pruned only if its estimate is more than this many standard errors below the threshold.
MARGIN_STANDARD_ERRORS = 5.5


def may_reach_threshold(
    threshold: float, estimates: np.ndarray, num_observed: np.ndarray
) -> np.ndarray:
    """Flag estimates that could reach ``threshold``, given the error for ``num_observed`` buckets."""
    standard_error = np.sqrt(threshold * (1 - threshold) / num_observed)
    return estimates >= threshold - MARGIN_STANDARD_ERRORS * standard_error


@dataclass(frozen=True)
class HyperMinHash:
    """Builds sketches of ``2 ** bucket_bits`` registers, split into LSH bands of ``band_rows``.

    With the defaults, the probability that two sets share no band is about 5e-6 at a Jaccard
    similarity of 0.75, and about 5e-8 at 0.8.
    """

    bucket_bits: int = 7
    band_rows: int = 4

    @property
    def buckets(self) -> int:
        """The number of registers in a sketch."""
        return 1 << self.bucket_bits

    def registers(self, hash_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one row of registers for each sorted array of 64-bit hashes."""
        hashes = np.concatenate(hash_sets)
        register_idx = np.repeat(
            np.arange(len(hash_sets)) * self.buckets,
            [len(hash_set) for hash_set in hash_sets],
        )
        register_idx += (hashes >> np.uint64(64 - self.bucket_bits)).astype(np.int64)
        min_hash_idx = np.flatnonzero(np.diff(register_idx, prepend=-1))

        fraction = (
            hashes[min_hash_idx] << np.uint64(self.bucket_bits) >> np.uint64(11)
        ) / 2.0**53
        mantissa, exponent = np.frexp(
            np.maximum(fraction, 2.0 ** -(MAX_LEADING_ZEROS + 1))
        )
        truncated_mantissa = ((2 * mantissa - 1) * (1 << MANTISSA_BITS)).astype(
            np.int64
        )
        registers = np.full(
            (len(hash_sets), self.buckets), EMPTY_REGISTER, REGISTER_DTYPE
        )
        registers.flat[register_idx[min_hash_idx]] = (
            -exponent << MANTISSA_BITS | truncated_mantissa
        )
        self._fill_empty(registers)
        return registers

    def band_keys(self, registers_col: str) -> Column:
        """Return an array with one 64-bit key per LSH band of the binary ``registers_col``."""
        band_bytes = self.band_rows * REGISTER_DTYPE.itemsize
        bands = range(self.buckets // self.band_rows)
        keys = (
            f"xxhash64({band}, substring({registers_col}, {band * band_bytes + 1}, {band_bytes}))"
            for band in bands
        )
        return F.expr(f"array({', '.join(keys)})")

    def similarities(
        self, registers: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate the pairwise Jaccard similarities of non-empty sets with known ``sizes``.

        Returns the estimates and the number of buckets that each is based on.
        """
        return self.estimate(registers[:, None], sizes[:, None], registers, sizes)

    def estimate(
        self,
        left: np.ndarray,
        left_sizes: np.ndarray,
        right: np.ndarray,
        right_sizes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like `similarities`, but compare two arrays of sketches element-wise."""
        num_matches = ((left == right) & (left < EMPTY_REGISTER)).sum(axis=-1)
        num_observed = ((left < EMPTY_REGISTER) | (right < EMPTY_REGISTER)).sum(axis=-1)
        return (
            num_matches - self.expected_collisions(left_sizes, right_sizes)
        ) / num_observed, num_observed

    def expected_collisions(
        self, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        """Return the expected number of register collisions between disjoint sets of these sizes.

        A bucket's minimum hash is approximately exponentially distributed. The mantissa quantizes
        each power-of-two range into equal steps, and two minima collide if they fall in the same step.
        """
        lower_bounds = 2.0 ** -np.arange(1, MAX_LEADING_ZEROS + 2)
        rate = ((left_sizes + right_sizes) / self.buckets)[..., None]
        range_probs = np.exp(-rate * lower_bounds) - np.exp(-rate * 2 * lower_bounds)
        mean_step = range_probs @ lower_bounds / (1 << MANTISSA_BITS)
        return left_sizes * (right_sizes / (left_sizes + right_sizes)) * mean_step

    def _fill_empty(self, registers: np.ndarray) -> None:
        """Densify in place: derive each empty bucket from the first filled one in its probe order."""
        num_buckets = self.buckets
        probes = np.argsort(
            mix_hash64(np.arange(num_buckets * num_buckets)).reshape(
                num_buckets, num_buckets
            ),
            axis=0,
        )
        is_filled = registers < EMPTY_REGISTER
        rows, buckets = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
        for probe in probes:
            is_hit = is_filled[rows, probe[buckets]]
            hit_rows = rows[is_hit]
            hit_buckets = buckets[is_hit]
            hash_input = (
                hit_buckets * num_buckets + probe[hit_buckets]
            ) << 16 | registers[hit_rows, probe[hit_buckets]]
            registers[hit_rows, hit_buckets] = (
                mix_hash64(hash_input).astype(REGISTER_DTYPE) | EMPTY_REGISTER
            )
            rows, buckets = rows[~is_hit], buckets[~is_hit]
