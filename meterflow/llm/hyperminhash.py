"""HyperMinHash sketches of shingle sets. Based on Yu and Weber, "HyperMinHash: MinHash in LogLog space" (2017).

The leading bits of a shingle's hash select a bucket. Each bucket's register stores the minimum of the remaining bits in
a floating-point encoding: the leading zero count, and the ten bits after the first set bit. An empty bucket is 0.
"""

import numpy as np
import xxhash

from meterflow.llm.arrays import GOLDEN_GAMMA, find_run_starts, mix64

_BUCKET_BITS = 7
_REMAINDER_BITS = 53
_MANTISSA_BITS = 10
NUM_BUCKETS = 1 << _BUCKET_BITS

# Upper bound on the probability that LSH banding misses a pair whose similarity is exactly at the threshold.
_FALSE_NEGATIVE_RATE = 1e-6
# A pair is pruned only if its estimate is this many standard errors below the threshold.
_STANDARD_ERRORS = 6

# For each bucket, a fixed random order in which to probe for a value to copy when it is empty.
_DENSIFICATION_ORDER = np.argsort(
    mix64(np.arange(1, NUM_BUCKETS**2 + 1, dtype=np.uint64)).reshape(
        NUM_BUCKETS, NUM_BUCKETS
    )
).astype(np.uint8)


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's word shingles.

    A text with fewer than ``shingle_words`` words is a single shingle. Words are split on ASCII whitespace, and only
    A-Z are lowercased.
    """
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    width = min(shingle_words, len(words))
    shingles = word_hashes[: len(words) - width + 1]
    for offset in range(1, width):
        shingles = (
            shingles * GOLDEN_GAMMA + word_hashes[offset : offset + len(shingles)]
        )
    shingles = np.sort(mix64(shingles))
    return shingles[find_run_starts(shingles)]


def compute_sketch(shingles: np.ndarray) -> np.ndarray:
    """Compute the 16-bit sketch registers for a sorted set of hashes."""
    buckets = shingles >> (64 - _BUCKET_BITS)
    min_indices = find_run_starts(buckets)
    remainders = (shingles[min_indices] << _BUCKET_BITS) >> (64 - _REMAINDER_BITS) | 1
    fraction, exponent = np.frexp(remainders.astype(np.float64))
    mantissa = ((2 * fraction - 1) * (1 << _MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros(NUM_BUCKETS, np.uint16)
    registers[buckets[min_indices]] = (
        _REMAINDER_BITS + 1 - exponent
    ) << _MANTISSA_BITS | mantissa
    return registers


def band_width(threshold: float) -> int:
    """Return the most registers per LSH band that meet the false negative target at ``threshold``, e.g. 4 for 0.8."""
    return next(
        (
            w
            for w in (8, 4, 2)
            if (1 - threshold**w) ** (NUM_BUCKETS // w) <= _FALSE_NEGATIVE_RATE
        ),
        1,
    )


def compute_band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Compute one hash per LSH band for each row of registers. Every row must have at least one non-empty bucket.

    Empty buckets are densified by copying the first non-empty bucket in their probe order, so small sets match as often
    as large ones.
    """
    values = registers.astype(np.uint64) << 8 | np.arange(NUM_BUCKETS, dtype=np.uint64)
    rows, buckets = np.nonzero(registers == 0)
    for probe in _DENSIFICATION_ORDER.T:
        if not len(rows):
            break
        source_buckets = probe[buckets]
        fill_values = registers[rows, source_buckets]
        values[rows, buckets] = fill_values.astype(np.uint64) << 8 | source_buckets
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    keys = np.arange(NUM_BUCKETS // width, dtype=np.uint64)
    for position in range(width):
        keys = mix64(keys * GOLDEN_GAMMA + values[:, position::width])
    return keys.view(np.int64)


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes.

    A bucket's minimum is exponentially distributed, and the range of hashes that map to the same register value
    doubles with each leading zero removed.
    """
    rate = size / NUM_BUCKETS
    other_rates = other_sizes / NUM_BUCKETS
    lower_bounds = 0.5 ** np.arange(1, 33)
    tail_probs = np.exp(-np.outer(rate + other_rates, lower_bounds))
    collision_prob = (
        rate
        * other_rates
        / (rate + other_rates)
        * ((tail_probs - tail_probs**2) @ lower_bounds)
        / (1 << _MANTISSA_BITS)
    )
    return NUM_BUCKETS * collision_prob


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return collision-corrected Jaccard estimates of one set against others, and the number of buckets used for each."""
    num_occupied = np.count_nonzero(registers | other_registers, axis=1)
    num_matching = np.count_nonzero(registers == other_registers, axis=1) - (
        NUM_BUCKETS - num_occupied
    )
    return (
        num_matching - expected_collisions(size, other_sizes)
    ) / num_occupied, num_occupied


def may_reach_threshold(
    threshold: float, estimates: np.ndarray, num_occupied: np.ndarray
) -> np.ndarray:
    """Return a mask of the estimates whose true similarity may reach ``threshold``, allowing for sampling error."""
    return (
        estimates
        >= threshold
        - _STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / num_occupied)
        - 1 / num_occupied
    )
