"""Order MinHash sketches of word shingles (Marçais, DeBlasio, Pandey and Kingsford, 2019).

Each sketch entry combines the few lowest-ranked shingles under one hash function, in text order.
Repeated shingles are distinguished by their occurrence number. Two texts match on an entry only if
they share those occurrences in the same order, so the match rate tracks edit similarity.
"""

from collections.abc import Sequence
from itertools import accumulate
from math import comb

import numpy as np

from feedgate.llm.ragged import (
    bounds_from_sizes,
    segment_ids,
    concat_ranges,
    run_starts,
)
from feedgate.llm.words import HASH_MULTIPLIER, mix64, word_hashes

_HIGH_BITS_MASK = np.uint64(0xFFFFFFFF00000000)


def hash_shingles(
    texts: Sequence[str], shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle hashes and per-text bounds. A text with some but too few words gets one short shingle."""
    hashes, bounds = word_hashes(texts)
    word_counts = np.diff(bounds)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    text_starts = bounds[:-1] + shingle_words * np.arange(len(texts))
    padded_hashes = np.zeros(len(hashes) + shingle_words * len(texts), np.uint64)
    padded_hashes[concat_ranges(text_starts, word_counts)] = hashes
    shingle_starts = concat_ranges(text_starts, shingle_counts)
    shingles = np.zeros(len(shingle_starts), np.uint64)
    for offset in range(shingle_words):
        shingles = shingles * HASH_MULTIPLIER + padded_hashes[shingle_starts + offset]
    return shingles, bounds_from_sizes(shingle_counts)


def label_occurrences(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hash each shingle together with its occurrence number within its text."""
    salted_shingles = shingles + mix64(segment_ids(bounds).astype(np.uint64))
    order = np.argsort(salted_shingles, kind="stable")
    group_starts = run_starts(salted_shingles[order])
    occurrence_numbers = np.empty(len(order), np.uint64)
    occurrence_numbers[order] = concat_ranges(
        np.zeros_like(group_starts), np.diff(group_starts, append=len(order))
    )
    return mix64(shingles + mix64(occurrence_numbers))


def compute_sketches(
    shingles: np.ndarray, bounds: np.ndarray, entries: int, minima: int
) -> np.ndarray:
    """Return one row of `entries` hashes for each text that has shingles."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    labelled_shingles = label_occurrences(shingles, bounds) & _HIGH_BITS_MASK
    positions = np.arange(len(shingles), dtype=np.uint64)
    sketches = np.empty((len(starts), entries), np.uint64)
    for entry, seed in enumerate(
        mix64(np.arange(1, entries + 1, dtype=np.uint64)) | np.uint64(1)
    ):
        # Pack the rank into the high 32 bits and the position into the low 32, so min also gives argmin.
        ranks = labelled_shingles * seed + positions
        min_positions = []
        for _ in range(minima):
            min_positions.append(np.minimum.reduceat(ranks, starts) & ~_HIGH_BITS_MASK)
            ranks[min_positions[-1]] |= _HIGH_BITS_MASK
        entry_hashes = np.full(len(starts), seed)
        for indices in np.sort(min_positions, axis=0):
            entry_hashes = mix64(entry_hashes + shingles[indices])
        sketches[:, entry] = entry_hashes
    return sketches.view(np.int64)


def required_sketch_matches(
    threshold: float, entries: int, minima: int, miss_rate: float
) -> int:
    """Return the highest required match count that misses at most `miss_rate` of pairs at the threshold (minimum 1)."""
    match_prob = threshold**minima
    binomial_pmf = (
        comb(entries, n) * match_prob**n * (1 - match_prob) ** (entries - n)
        for n in range(entries)
    )
    return max(
        1,
        sum(
            cumulative_prob <= miss_rate for cumulative_prob in accumulate(binomial_pmf)
        ),
    )
