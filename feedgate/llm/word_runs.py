"""Find word n-grams shared by two sets of texts."""

from collections.abc import Iterator

import numpy as np

from feedgate.llm.ragged import bounds_from_sizes
from feedgate.llm.words import HASH_MULTIPLIER

_PREFILTER_BITS = 22

# Parallel arrays of text indices and word offsets within those texts.
MatchPositions = tuple[np.ndarray, np.ndarray]


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of `length` consecutive words."""
    ngrams = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for offset in range(length):
        ngrams += hashes[offset : offset + len(ngrams)]
        ngrams *= HASH_MULTIPLIER
    return ngrams


class NgramIndex:
    """Index of all `length`-word n-grams, built from word hashes and text boundary offsets."""

    def __init__(self, hashes: np.ndarray, bounds: np.ndarray, length: int):
        self.bounds, self.length = bounds, length
        ngrams = ngram_hashes(hashes, length)
        starts = _filter_within_text_bounds(np.argsort(ngrams), bounds, length)
        self.starts, self.runs = starts, ngrams[starts]
        # Most n-grams have no match, so a hash-prefix prefilter lets them skip the binary search.
        self.sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self.sieve[_prefilter_slots(self.runs)] = True

    def shared(
        self, hashes: np.ndarray, bounds: np.ndarray, batch_size: int
    ) -> Iterator[tuple[MatchPositions, MatchPositions]]:
        """Yield batches of start positions of matching n-grams in the query and indexed texts."""
        ngrams = ngram_hashes(hashes, self.length)
        starts = _filter_within_text_bounds(
            np.flatnonzero(self.sieve[_prefilter_slots(ngrams)]), bounds, self.length
        )
        lower, upper = (
            self.runs.searchsorted(ngrams[starts], side) for side in ("left", "right")
        )
        match_bounds = bounds_from_sizes(upper - lower)
        for batch_start in range(0, match_bounds[-1], batch_size):
            candidates, match_offsets = _places(
                np.arange(batch_start, min(batch_start + batch_size, match_bounds[-1])),
                match_bounds,
            )
            indexed_starts = self.starts[lower[candidates] + match_offsets]
            yield _places(starts[candidates], bounds), _places(
                indexed_starts, self.bounds
            )


def _prefilter_slots(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams >> np.uint64(64 - _PREFILTER_BITS)).view(np.int64)


def _places(positions: np.ndarray, bounds: np.ndarray) -> MatchPositions:
    segment_ids = np.searchsorted(bounds, positions, "right") - 1
    return segment_ids, positions - bounds[segment_ids]


def _filter_within_text_bounds(
    starts: np.ndarray, bounds: np.ndarray, length: int
) -> np.ndarray:
    return starts[starts + length <= bounds[np.searchsorted(bounds, starts, "right")]]
