"""Suffix array and longest common prefix (LCP) array construction for a single shard of bytes."""

import numpy as np

from tabaudit.llm.arrays import change_mask, uint64_windows

LEADING_BYTES = 7
LANE_LENGTH = 64


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling (Larsson and Sadakane, "Faster Suffix Sorting", 2007).

    Suffixes that share their first ``depth`` bytes form a group, ranked by its position in the array. Each pass
    sorts every group by the rank of the suffix ``depth`` bytes ahead, which doubles the depth. Singleton groups
    are fully sorted and are skipped in later passes.
    """
    size = len(data)
    suffixes = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    unsorted = np.arange(size)
    # The initial key's last byte is the suffix length, so a shorter suffix sorts first when padding causes a tie.
    keys = uint64_windows(data)[:size].byteswap() >> 8 << 8 | np.minimum(
        size - suffixes, LEADING_BYTES
    ).view(np.uint64)
    depth = LEADING_BYTES
    while len(unsorted):
        order = np.argsort(keys)
        members = suffixes[unsorted][order]
        is_group_start = change_mask(keys[order])
        new_ranks = np.maximum.accumulate(unsorted * is_group_start) + 1
        suffixes[unsorted], ranks[members] = members, new_ranks
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        unsorted = unsorted[tied]
        keys = (
            new_ranks[tied] * (size + 1)
            + ranks[np.minimum(members[tied] + depth, size)]
        )
        depth *= 2
    return suffixes


def lcp_array(data: np.ndarray, suffixes: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``limit`` (Kasai et al., 2001).

    In text order, the LCP drops by at most one byte from one suffix to the next, so comparison resumes from that
    offset. The text is split into lanes that are scanned in lockstep to vectorize the loop.
    """
    size = len(data)
    predecessors = np.full(size, size)
    predecessors[suffixes[1:]] = suffixes[:-1]
    packed_bytes = uint64_windows(data)
    lcp = np.zeros(size, np.int32)
    matched = np.zeros(-(-size // LANE_LENGTH), np.int64)
    for step in range(min(LANE_LENGTH, size)):
        starts = np.arange(step, size, LANE_LENGTH)
        prev_starts = predecessors[starts]
        max_lcp = np.minimum(size - np.maximum(starts, prev_starts), limit)
        matched = np.clip(matched[: len(starts)] - 1, 0, max_lcp)
        lanes = np.flatnonzero(matched < max_lcp)
        while len(lanes):
            diff_bits = (
                packed_bytes[starts[lanes] + matched[lanes]]
                ^ packed_bytes[prev_starts[lanes] + matched[lanes]]
            )
            equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
            matched[lanes] = np.minimum(matched[lanes] + equal_bytes, max_lcp[lanes])
            lanes = lanes[(diff_bits == 0) & (matched[lanes] < max_lcp[lanes])]
        lcp[starts] = matched
    return lcp[suffixes]


def window_classes(data: np.ndarray, length: int) -> np.ndarray:
    """Return the dense lexicographic rank of each window of ``length`` bytes, so identical windows share a class id."""
    suffixes = suffix_array(data)
    classes = np.empty(len(data), np.int32)
    classes[suffixes] = np.cumsum(lcp_array(data, suffixes, length) < length) - 1
    return classes
