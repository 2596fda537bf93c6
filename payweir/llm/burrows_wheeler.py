"""Find repeated substrings in a block of bytes using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) values of adjacent sorted rotations are computed in increasing
order by breadth-first backward extension of intervals (Beller, Gog, Ohlebusch and Schnattinger,
2013). The search stops at the target length: adjacent rotations with no LCP value by then share a
prefix of at least that length.
"""

import numpy as np

from payweir.llm.arrays import ranges

# Sized so that two ranks and a position can be packed into one 64-bit sort key.
POSITION_BITS = 21
MAX_BLOCK_BYTES = 1 << POSITION_BITS


def mark_repeated_windows(
    text: np.ndarray, is_window: np.ndarray, length: int
) -> np.ndarray:
    """Flag the positions in ``is_window`` whose ``length``-byte window repeats an earlier one."""
    suffix_array = build_suffix_array(text, length)
    lcp = build_bounded_lcp_array(text[suffix_array - 1], length)
    group_starts = np.flatnonzero(lcp < length)
    first_positions = np.minimum.reduceat(
        np.where(is_window[suffix_array], suffix_array, len(text)), group_starts
    )
    is_repeated = np.zeros(len(text), bool)
    is_repeated[
        suffix_array[
            suffix_array
            > np.repeat(first_positions, np.diff(group_starts, append=len(text)))
        ]
    ] = True
    return is_repeated & is_window


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build the cyclic suffix array by prefix doubling, sorted on at least ``depth`` bytes."""
    positions, prefix_len = np.arange(len(text)), 5
    keys = np.zeros(len(text), np.int64)
    for shift in range(prefix_len):
        keys <<= 8
        keys |= np.roll(text, -shift)
    while True:
        keys <<= POSITION_BITS
        keys |= positions
        keys.sort()
        suffix_array = keys & (MAX_BLOCK_BYTES - 1)
        if prefix_len >= depth:
            return suffix_array
        keys >>= POSITION_BITS
        ranks = np.zeros(len(text), np.int32)
        ranks[suffix_array[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.int32)
        keys = ranks.astype(np.int64) << POSITION_BITS
        keys |= np.roll(ranks, -prefix_len)
        prefix_len *= 2


def build_bounded_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each sorted rotation and its predecessor, capped at ``limit``.

    An interval contains the rotations that share a prefix. Prepending a byte to that prefix maps
    the interval's rows with that byte in ``bwt`` to a new interval (LF mapping). If the new
    interval's end boundary has no LCP value yet, the rotations on either side first differ at the
    current depth. Only those intervals are extended further, so intervals never outnumber rows.
    """
    size = len(bwt)
    sorted_rows = np.argsort(bwt, kind="stable")
    same_byte = np.flatnonzero(np.diff(bwt[sorted_rows]) == 0)
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[sorted_rows] = np.arange(size)
    prev_occurrence = np.full(size, -1, np.int32)
    next_occurrence = np.full(size, size, np.int32)
    prev_occurrence[sorted_rows[same_byte + 1]] = sorted_rows[same_byte]
    next_occurrence[sorted_rows[same_byte]] = sorted_rows[same_byte + 1]

    lcp = np.full(size + 1, limit, np.min_scalar_type(limit))
    lcp[0] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for depth in range(limit):
        widths = ends - starts
        rows = ranges(starts, widths)
        # A byte's first and last occurrences bound its extended interval; extensions never overlap.
        first_rows = rows[prev_occurrence[rows] < np.repeat(starts, widths)]
        last_rows = rows[next_occurrence[rows] >= np.repeat(ends, widths)]
        starts = np.sort(lf_mapping[first_rows])
        ends = np.sort(lf_mapping[last_rows]) + 1
        is_new = lcp[ends] == limit
        starts, ends = starts[is_new], ends[is_new]
        if not len(ends):
            break
        lcp[ends] = depth
    return lcp[:size]
