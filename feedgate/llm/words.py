"""Word tokenization and hashing for batches of texts, using ragged arrays.

A word is a contiguous sequence of letters, digits and combining marks, compared case-insensitively.
"""

import unicodedata
from collections.abc import Callable, Sequence

import numpy as np

from feedgate.llm.ragged import bounds_from_sizes

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Characters per batch. Limits the memory used by intermediate arrays with wide dtypes.
_BATCH_SIZE = 200_000


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated code points and text boundary offsets, with a newline after each text."""
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    return codes, bounds_from_sizes([len(text) + 1 for text in texts])


def translate(
    codes: np.ndarray, map_char: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Apply `map_char` to all characters, calling it once per distinct character."""
    batch_slices = [
        slice(start, start + _BATCH_SIZE) for start in range(0, len(codes), _BATCH_SIZE)
    ]
    table = np.zeros(codes.max(initial=0) + 1, dtype)
    distinct_codes = np.flatnonzero(
        sum(np.bincount(codes[batch], minlength=len(table)) for batch in batch_slices)
    )
    table[distinct_codes] = [map_char(chr(code)) for code in distinct_codes]
    translated = np.empty(len(codes), dtype)
    for batch in batch_slices:
        translated[batch] = table.take(codes[batch])
    return translated


def word_letter(character: str) -> int:
    """Return the lowercase code point of a word character, or 0 for any other character."""
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LNM" else 0
    )


def word_spans(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each contiguous span of non-zero code points."""
    boundaries = np.flatnonzero(np.diff(letters != 0, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]


def span_hashes(letters: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of the span from each start to the next, ignoring trailing zeros."""
    if len(starts) > 1 and len(letters) > _BATCH_SIZE:
        left_starts, right_starts = np.array_split(starts, 2)
        left, right = np.split(letters, right_starts[:1])
        return np.append(
            span_hashes(left, left_starts),
            span_hashes(right, right_starts - right_starts[0]),
        )
    powers = np.cumprod(np.full(len(letters) + 1, HASH_MULTIPLIER))
    sums = np.add.reduceat(letters * powers[:-1], starts)
    # Dividing by the power at the span's start makes the polynomial hash position-independent.
    return mix64(
        sums
        * powers[len(letters) - starts]
        * np.uint64(pow(int(powers[-1]), -1, 1 << 64))
    )


def word_hashes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and the offsets that delimit each text's words."""
    codes, bounds = code_points(texts)
    letters = translate(codes, word_letter, np.uint32)
    starts, _ = word_spans(letters)
    return span_hashes(letters, starts), np.searchsorted(starts, bounds)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))
