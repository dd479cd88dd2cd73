"""Longest common subsequence (LCS) using banded bit-parallel alignment."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_CELLS_PER_BATCH = 4_000_000
_INITIAL_BAND_SLACK = 14


def lcs_length(left: np.ndarray, right: np.ndarray, slack: int | None = None) -> int:
    """Return the length of the longest common subsequence of two hash sequences.

    `slack` limits the search to alignments that skip at most that many elements of the shorter
    sequence. The result is exact if an optimal alignment is in this band, else an underestimate.
    """
    shorter, longer = sorted((left, right), key=len)
    if not len(shorter):
        return 0
    slack = len(shorter) if slack is None else slack
    width = len(longer) - len(shorter) + 2 * slack + 1
    padded = np.zeros(len(longer) + 2 * slack, longer.dtype)
    padded[slack : slack + len(longer)] = longer
    band = sliding_window_view(padded, width)

    # Each row of the DP table is a bit vector whose zero bits mark where the LCS length increases.
    # The addition carries out of the band if and only if the row's last value has increased.
    band_mask = (1 << width) - 1
    high_bit = 1 << (width - 1)
    row, length = band_mask, 0
    batch_size = max(1, _CELLS_PER_BATCH // width)
    for start in range(0, len(shorter), batch_size):
        is_match = (
            band[start : start + batch_size]
            == shorter[start : start + batch_size, None]
        )
        packed = np.packbits(is_match, axis=1, bitorder="little")
        for matches in (
            np.ascontiguousarray(packed).view(f"V{packed.shape[1]}").ravel().tolist()
        ):
            matched_bits = row & int.from_bytes(matches, "little")
            total = row + matched_bits
            length += total >> width
            row = ((total | (row - matched_bits)) & band_mask) >> 1 | high_bit
    return length


def has_common_subsequence(
    left: np.ndarray, right: np.ndarray, min_length: int
) -> bool:
    """Return whether the LCS length is at least `min_length`, widening the band only as needed."""
    max_slack = min(len(left), len(right)) - min_length
    if max_slack < 0:
        return False
    slack = min(_INITIAL_BAND_SLACK, max_slack)
    while lcs_length(left, right, slack) < min_length:
        if slack == max_slack:
            return False
        slack = min(8 * slack, max_slack)
    return True
