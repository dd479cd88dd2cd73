"""Gap-weighted subsequence kernel between words (Lodhi et al., 2002), and its tokenizer.

Word similarity is based on shared subsequences of length 3, each discounted by the number of
characters it skips, so obfuscations like "idiiot" and "stuxpid" stay close to the original words.
The kernel between two sentences is the sum over all pairs of their deduplicated words.
"""

from collections.abc import Iterator, Sequence
from itertools import product
from string import ascii_lowercase, digits
from typing import NamedTuple

import numpy as np
import pandas as pd

from feedgate.llm.ragged import (
    bounds_from_sizes,
    segment_ids,
    concat_ranges,
    run_starts,
)
from feedgate.llm.words import (
    code_points,
    span_hashes,
    translate,
    word_letter,
    word_spans,
)

SYMBOL_BITS = 7
_OPEN, _CLOSE = 1, 2
# Non-ASCII letters are hashed into the symbols not used by ASCII letters, digits or word markers.
_SPARE_SYMBOLS = np.array(
    [code for code in range(3, 128) if chr(code) not in ascii_lowercase + digits]
)
_SPACE, _STOP = 1, 2
_WORDS_PER_SENTENCE = 64
_WORDS_PER_BATCH = 1024


class Spellings(NamedTuple):
    """Words encoded as a ragged array of symbols, each wrapped in start and end markers."""

    symbols: np.ndarray
    bounds: np.ndarray

    @property
    def size(self) -> int:
        """The number of words."""
        return len(self.bounds) - 1

    def take(self, word_ids: np.ndarray) -> "Spellings":
        """Return the words at the given indices."""
        sizes = self.bounds[word_ids + 1] - self.bounds[word_ids]
        return Spellings(
            self.symbols[concat_ranges(self.bounds[word_ids], sizes)],
            bounds_from_sizes(sizes),
        )


class Sentences(NamedTuple):
    """Tokenized texts: each text is a sequence of sentences, each a sequence of `vocabulary` ids."""

    vocabulary: Spellings
    words: np.ndarray
    bounds: np.ndarray
    text_bounds: np.ndarray


def tokenize_sentences(texts: Sequence[str]) -> Sentences:
    """Split texts on whitespace and sentence ends. "i.d-iot" and "i d i o t" are one word each.

    Words are deduplicated within each sentence and overlong sentences are split, so that many weak
    similarities can't add up to a false positive.
    """
    letters, word_bounds, is_sentence_start, bounds = _tokenize_words(texts)
    word_ids, unique_hashes = pd.factorize(span_hashes(letters, word_bounds[:-1]))
    representatives = np.empty(len(unique_hashes), np.intp)
    representatives[word_ids] = np.arange(len(word_ids))
    vocabulary = _encode_spellings(
        letters, word_bounds[representatives], np.diff(word_bounds)[representatives]
    )
    del letters, word_bounds

    raw_starts = np.flatnonzero(is_sentence_start)
    num_chunks = (
        np.diff(raw_starts, append=len(word_ids)) - 1
    ) // _WORDS_PER_SENTENCE + 1
    starts = (
        np.repeat(raw_starts, num_chunks)
        + concat_ranges(0 * raw_starts, num_chunks) * _WORDS_PER_SENTENCE
    )
    sentence_word_keys = pd.unique(
        segment_ids(np.append(starts, len(word_ids))) << 32 | word_ids
    )
    sizes = np.bincount(sentence_word_keys >> 32)
    text_bounds = np.searchsorted(starts, bounds)
    return Sentences(
        vocabulary,
        sentence_word_keys & 0xFFFFFFFF,
        bounds_from_sizes(sizes),
        text_bounds,
    )


def _tokenize_words(
    texts: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the letters, word bounds, per-word sentence-start flags and text bounds."""
    codes, bounds = code_points(texts)
    letters = translate(codes, word_letter, np.uint32)
    starts, ends = word_spans(letters)
    separators = np.roll(
        np.bitwise_or.reduceat(translate(codes, _classify_separator, np.uint8), starts),
        1,
    )
    del codes

    is_single_letter = ends - starts == 1
    is_letter_pair = (
        is_single_letter & np.roll(is_single_letter, 1) & (separators == _SPACE)
    )
    is_spelt_out = is_letter_pair & (
        np.roll(is_letter_pair, 1) | np.roll(is_letter_pair, -1)
    )
    first_spans = np.flatnonzero((separators & _SPACE > 0) & ~is_spelt_out)
    letters = letters[letters != 0]
    word_bounds = np.append(bounds_from_sizes(ends - starts)[first_spans], len(letters))
    return (
        letters,
        word_bounds,
        separators[first_spans] & _STOP > 0,
        np.searchsorted(starts[first_spans], bounds),
    )


def _classify_separator(character: str) -> int:
    return _SPACE * character.isspace() | _STOP * (character in ".!?\n")


def _encode_spellings(
    letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> Spellings:
    codes = letters[concat_ranges(starts, sizes)]
    bounds = bounds_from_sizes(sizes + 2)
    symbols = np.full(bounds[-1], _CLOSE, np.uint8)
    symbols[bounds[:-1]] = _OPEN
    encoded = np.where(codes < 128, codes, _SPARE_SYMBOLS[codes % len(_SPARE_SYMBOLS)])
    symbols[concat_ranges(bounds[:-1] + 1, sizes)] = encoded
    return Spellings(symbols, bounds)


class SubsequenceKernel:
    """Normalised kernel between arbitrary words and fixed landmarks, raised to the power `degree`.

    A subsequence may skip up to `max_gap` letters, each scaling its weight by `decay`, so the cost
    is linear in word length. The exponent suppresses weak similarity between unrelated words.
    """

    def __init__(self, landmarks: Spellings, decay: float, max_gap: int, degree: int):
        self.decay = decay
        self.max_gap = max_gap
        self.degree = degree
        self.size = landmarks.size
        word_ids, codes, weights = self._features(landmarks)
        order = np.argsort(codes, kind="stable")
        self.owners = word_ids[order]
        self.codes = codes[order]
        self.weights = weights[order]

    def rows(self, words: Spellings) -> Iterator[np.ndarray]:
        """Yield the words-by-landmarks kernel matrix in batches of rows."""
        unique_codes, offsets, landmark_counts = np.unique(
            self.codes, return_index=True, return_counts=True
        )
        postings, counts = np.zeros((2, 1 << 3 * SYMBOL_BITS), np.int32)
        postings[unique_codes], counts[unique_codes] = offsets, landmark_counts
        for start in range(0, max(1, words.size), _WORDS_PER_BATCH):
            batch = words.take(
                np.arange(start, min(words.size, start + _WORDS_PER_BATCH))
            )
            word_ids, codes, weights = self._features(batch)
            matched = np.flatnonzero(counts[codes])
            sizes = counts[codes[matched]]
            entries = concat_ranges(postings[codes[matched]], sizes)
            flat_indices = (
                np.repeat(word_ids[matched] * self.size, sizes) + self.owners[entries]
            )
            products = np.repeat(weights[matched], sizes) * self.weights[entries]
            cosines = np.bincount(
                flat_indices, products, batch.size * self.size
            ).astype(np.float32)
            yield np.prod([cosines] * self.degree, axis=0).reshape(
                batch.size, self.size
            )

    def matrix(self, words: Spellings) -> np.ndarray:
        """Return the full words-by-landmarks kernel matrix."""
        return np.concatenate(list(self.rows(words)))

    def _features(self, words: Spellings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse L2-normalised feature vectors as (word id, subsequence, weight) arrays."""
        symbols = words.symbols.astype(np.int64)
        word_ids = segment_ids(words.bounds)
        gap_bits = self.max_gap.bit_length()
        heads = (word_ids << SYMBOL_BITS | symbols) << SYMBOL_BITS
        keys = []
        for left_gap, right_gap in product(range(self.max_gap + 1), repeat=2):
            if (total_gap := left_gap + right_gap) <= self.max_gap:
                tails = symbols[total_gap + 2 :]
                middles = symbols[left_gap + 1 :][: len(tails)]
                trigrams = (heads[: len(tails)] | middles) << SYMBOL_BITS | tails
                keys.append(
                    trigrams[word_ids[: len(tails)] == word_ids[total_gap + 2 :]]
                    << gap_bits
                    | total_gap
                )
        keys = np.sort(np.concatenate(keys))
        group_starts = run_starts(keys >> gap_bits)
        decay_factors = self.decay ** np.arange(1 << gap_bits)
        weights = np.add.reduceat(
            decay_factors[keys & ((1 << gap_bits) - 1)], group_starts
        )
        entries = keys[group_starts] >> gap_bits
        word_ids = entries >> 3 * SYMBOL_BITS
        codes = entries & ((1 << 3 * SYMBOL_BITS) - 1)
        return (
            word_ids,
            codes,
            weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
        )
