"""Weighted word shingles, probability Jaccard similarity and ProbMinHash signatures.

The similarity is defined in Moulton and Jiang, "Maximally consistent sampling and the Jaccard index
of probability distributions" (2018); with equal weights it reduces to the standard Jaccard index.
Signatures use the ProbMinHash1a algorithm from Ertl, "ProbMinHash" (2020).
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logtally.llm.arrays import (
    lengths_to_offsets,
    mix64,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)
from logtally.llm.words import split_words

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ShingleBags:
    """Each text's distinct shingle hashes, in ascending order, and their counts."""

    shingles: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray


def build_shingle_bags(texts: pa.Array, width: int) -> ShingleBags:
    """Build case-insensitive shingles of ``width`` words. A shorter text forms a single shingle."""
    words = split_words(pc.utf8_lower(texts))
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width - 1), 0)
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for i in range(width):
        hashes = hashes * _GOLDEN_RATIO + padded[i : i + len(hashes)]

    sizes = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = hashes[
        concat_ranges(words.bounds[:-1] + (width - 1) * np.arange(len(sizes)), sizes)
    ]
    offsets = lengths_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    runs = run_offsets(hashes, offsets_to_row_indices(offsets))
    return ShingleBags(
        hashes[runs[:-1]],
        np.diff(runs).astype(np.int32),
        np.searchsorted(runs, offsets),
    )


def compute_log_weights(counts: np.ndarray) -> np.ndarray:
    """Return log-scaled weights, so that a frequently repeated phrase does not dominate a text."""
    return 1 + np.log(counts)


def compute_signatures(bags: ShingleBags, size: int) -> np.ndarray:
    """Compute a ProbMinHash signature of ``size`` shingles for each text.

    Two signatures agree at each position with probability equal to the texts' similarity.

    Each shingle is a Poisson process, seeded by its hash, with a rate equal to its weight. Each
    arrival is assigned to a random register, which keeps the earliest shingle. A process stops once
    its time passes all of its text's registers, so a long text needs about one draw per shingle.
    """
    num_texts = len(bags.bounds) - 1
    min_times = np.full(num_texts * size, np.inf)
    signatures = np.zeros(num_texts * size, np.uint64)
    shingles = bags.shingles
    rates = compute_log_weights(bags.counts)
    text_idx = offsets_to_row_indices(bags.bounds)
    last_times, num_draws = np.zeros(len(shingles)), 0
    while len(shingles):
        draws = np.arange(num_draws, num_draws + 1 + num_draws // 4, dtype=np.uint64)
        bits = mix64(shingles + _GOLDEN_RATIO * draws[:, None])
        interarrival_times = -np.log(((bits >> 24) + 0.5) / 2**40) / rates
        times = last_times + np.cumsum(interarrival_times, axis=0)
        registers = text_idx * size + ((bits & 0xFFFFFF) * size >> 24).view(np.int64)
        np.minimum.at(min_times, registers.ravel(), times.ravel())
        earliest_idx = np.flatnonzero(min_times[registers] == times)
        signatures[registers.ravel()[earliest_idx]] = shingles[
            earliest_idx % len(shingles)
        ]

        active = np.flatnonzero(
            times[-1] < min_times.reshape(num_texts, size).max(axis=1)[text_idx]
        )
        shingles = shingles[active]
        rates = rates[active]
        text_idx = text_idx[active]
        last_times = times[-1][active]
        num_draws += len(draws)
    return signatures.reshape(num_texts, size)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each signature band, seeding with the band index so that keys differ across bands."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for registers in np.hsplit(signatures, signatures.shape[1] // num_bands):
        keys = mix64(keys + _GOLDEN_RATIO) ^ registers
    return keys.view(np.int64)


def probability_jaccard(
    shingles_a: np.ndarray,
    counts_a: np.ndarray,
    shingles_b: np.ndarray,
    counts_b: np.ndarray,
) -> float:
    """Compute the exact probability Jaccard similarity of two shingle bags.

    This is the sum over shared shingles i of 1 / sum over all j of max(a[j] / a[i], b[j] / b[i]).
    After sorting by a / b, the maximum is the second term for j before i and the first term for j
    after i, so two cumulative sums replace the inner sum.
    """
    weights_a = compute_log_weights(counts_a)
    weights_b = compute_log_weights(counts_b)
    indices_b = np.searchsorted(shingles_b, shingles_a) % len(shingles_b)
    is_shared = shingles_b[indices_b] == shingles_a
    a = weights_a[is_shared]
    b = weights_b[indices_b[is_shared]]
    order = np.argsort(a / b, kind="stable")
    a, b = a[order], b[order]
    denominators = (weights_a.sum() - a.cumsum()) / a + (
        weights_b.sum() - b.sum() + b.cumsum()
    ) / b
    return float((1 / denominators).sum())
