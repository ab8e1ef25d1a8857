"""Blocking keys, lossless filters and exact verification for joining lines on edit similarity.

The length of the longer line determines which keys a pair joins on. Short lines use their deletion neighborhood (the
result of every allowed set of deletions), which has no false negatives. Longer lines use MinHash LSH bands (Broder,
1997) over character n-grams: a pair with n-gram Jaccard similarity ``j`` is missed with a probability of about
``(1 - j ** 4) ** 64``.
"""

import math
from collections.abc import Iterator
from functools import cache, reduce
from itertools import combinations, count, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tabaudit.llm.arrays import (
    batch_by_count,
    change_mask,
    extend,
    mix,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    text_bytes,
)

SHORT_LINE = 15
BANDS, BAND_HASHES = 64, 4
SEEDS = mix(np.arange(BANDS, dtype=np.uint64))
# (min length, exclusive max length, n-gram size, MinHashes per permutation). The n-gram size grows with line length
# because long lines in the same language share most of their short n-grams.
LENGTH_CLASSES = [
    (SHORT_LINE, 30, 3, 4),
    (30, 100, 5, 8),
    (100, 250, 6, 32),
    (250, math.inf, 7, 64),
]
NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
NGRAMS_PER_BATCH = 1 << 16
HISTOGRAM_BITS = {1: 7, 2: 9}
PIECE, PIECES_AT_ONCE = 64, 1 << 13
# Approximate minimum edit distance between a segment and unrelated text. Affects performance only.
UNRELATED_EDITS = 34
CHARS_PER_BATCH = 1 << 22
STRIDE = PIECE // 2
# Up to this many 64-bit words, a single Python integer is faster than an array.
FEW_WORDS = 400
# Chunk size, in 64-bit words, that keeps the computation of occurrence and match masks within the CPU cache.
CACHED_WORDS = 1 << 9
ALL_BITS = ~np.uint64(0)
DIGIT_BITS = 8


class _LineSegments(NamedTuple):
    """Lines split into segments of 64 ``letters``, with a position bitmask per segment and letter in ``occurrences``.

    Characters of a large alphabet are encoded as multiple digits in the given ``base``, with one layer per digit in
    both arrays. ``occurrences`` ends with an empty sentinel segment.
    """

    lengths: np.ndarray
    offsets: np.ndarray
    base: int
    letters: np.ndarray
    occurrences: np.ndarray


def line_keys(
    lines: pa.Array, similarity: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield arrays of line indices and their uniformly distributed 64-bit join keys. Each line's keys are distinct."""
    lengths = pc.utf8_length(lines).to_numpy()
    for length in np.unique(lengths[lengths < SHORT_LINE]).tolist():
        rows = np.flatnonzero(lengths == length)
        char_hashes = mix(
            _line_ngrams(lines.take(rows), 1)[1].astype(np.uint64)
        ).reshape(-1, length)
        keys = np.sort(mix(char_hashes @ _deletion_weights(length, similarity)))
        distinct = np.diff(keys, prepend=~keys[:, :1]) != 0
        yield rows.repeat(distinct.sum(axis=1)), keys[distinct]
    # Batch ASCII-only lines separately, since they need no decoding.
    is_ascii = lengths == pc.binary_length(lines).to_numpy()
    for (min_length, max_length, ngram_size, num_bins), charset_mask in product(
        LENGTH_CLASSES, (is_ascii, ~is_ascii)
    ):
        members = np.flatnonzero(
            charset_mask
            & (lengths / min_length >= similarity)
            & (lengths >= ngram_size)
            & (lengths < max_length)
        )
        for rows in batch_by_count(members, lengths[members], NGRAMS_PER_BATCH):
            keys, non_empty = _minhash_bands(
                lines.take(rows), lengths[rows], ngram_size, num_bins
            )
            yield rows.repeat(non_empty.sum(axis=1)), keys[non_empty]


def similarity_bounds(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return pairwise upper bounds on edit similarity, given that one edit changes at most ``n`` n-grams."""
    max_lengths = np.maximum.outer(
        *(pc.utf8_length(side).to_numpy() for side in (left, right))
    )
    edits = np.zeros(max_lengths.shape, np.int64)
    for ngram_size, bits in HISTOGRAM_BITS.items():
        right_counts = _histograms(right, ngram_size, bits)
        for row, left_counts in enumerate(_histograms(left, ngram_size, bits)):
            edits[row] = np.maximum(
                edits[row],
                (max_lengths[row] - np.minimum(left_counts, right_counts).sum(axis=1))
                // ngram_size,
            )
    return (max_lengths - edits) / max_lengths


def may_be_similar(
    lines: pa.Array, left: np.ndarray, right: np.ndarray, similarity: float
) -> np.ndarray:
    """Return a candidate mask for pairs of line indices, with no false negatives. Tighter than the n-gram count bound.

    The edit distance is at least the sum of each segment's distance to its best-matching substring of the other line.
    The first few segments are enough to reject unrelated lines. The rest are aligned only for the remaining pairs
    whose first segments matched poorly enough to make rejection likely.
    """
    segments, left, right = _segment_lines(lines, left, right)
    lengths = segments.lengths
    num_segments = np.diff(segments.offsets)[left]
    max_lengths = np.maximum(lengths[left], lengths[right])
    max_edits = np.ceil(max_lengths * (1 - similarity)).astype(np.int64)
    edits = np.zeros_like(max_lengths)
    processed = np.zeros_like(max_lengths)
    for stop in (
        np.minimum(max_edits // UNRELATED_EDITS + 1, num_segments),
        num_segments,
    ):
        should_check = (processed < stop) & (
            edits * num_segments >= max_edits * processed
        )
        pending = np.flatnonzero(
            should_check & ((max_lengths - edits) / max_lengths >= similarity)
        )
        for pairs in batch_by_count(
            pending, (stop - processed)[pending], PIECES_AT_ONCE
        ):
            counts = stop[pairs] - processed[pairs]
            left_idx = left[pairs].repeat(counts)
            right_idx = right[pairs].repeat(counts)
            segment_idx = concat_ranges(processed[pairs], counts)
            sizes = np.minimum(lengths[left_idx] - segment_idx * PIECE, PIECE)
            length_diff = lengths[right_idx] - lengths[left_idx]
            window_start, window_end = _alignment_window(
                segment_idx * PIECE,
                sizes,
                length_diff,
                max_edits[pairs].repeat(counts),
                lengths[right_idx],
            )
            table_offsets = (segments.offsets[left_idx] + segment_idx) * segments.base
            starts = segments.offsets[right_idx] * PIECE + window_start
            distances = _min_substring_distances(
                segments.occurrences[0],
                table_offsets,
                sizes,
                segments.letters[0].ravel(),
                starts,
                window_end - window_start,
            )
            edits[pairs] += np.add.reduceat(distances, lengths_to_offsets(counts)[:-1])
        processed = stop
    return (max_lengths - edits) / max_lengths >= similarity


def are_similar(
    lines: pa.Array, left: np.ndarray, right: np.ndarray, similarity: float
) -> np.ndarray:
    """Return whether the exact edit similarity is at least ``similarity``, for index pairs of non-empty lines.

    The distance matrix is computed only on the diagonals reachable within the edit budget, stopping early once the
    budget is exceeded (Ukkonen, 1985). The computation is vectorized across pairs.
    """
    segments, left, right = _segment_lines(lines, left, right)
    left, right = np.where(
        segments.lengths[left] >= segments.lengths[right], (left, right), (right, left)
    )
    max_lengths = segments.lengths[left]
    max_edits = np.ceil(max_lengths * (1 - similarity)).astype(np.int64)
    edits = np.zeros_like(max_lengths)
    order = np.argsort(max_lengths)
    for pairs in batch_by_count(order, max_lengths[order], CHARS_PER_BATCH):
        edits[pairs] = _banded_edit_distances(
            segments, left[pairs], right[pairs], max_edits[pairs]
        )
    return (max_lengths - edits) / max_lengths >= similarity


def _segment_lines(
    lines: pa.Array, left: np.ndarray, right: np.ndarray
) -> tuple[_LineSegments, np.ndarray, np.ndarray]:
    """Segment the lines referenced by the pairs, and remap the pair indices to that subset."""
    line_indices, inverse = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    lines = lines.take(line_indices)
    lengths = pc.utf8_length(lines).to_numpy().astype(np.int64)
    offsets = lengths_to_offsets(-(-lengths // PIECE))
    characters = _code_points(lines, PIECE)
    used = np.zeros(characters.max(initial=0) + 1, bool)
    used[characters] = True
    alphabet_size = max(int(np.count_nonzero(used)), 2)
    num_digits = math.ceil(math.log2(alphabet_size) / DIGIT_BITS)
    base = next(base for base in count(2) if base**num_digits >= alphabet_size)
    char_codes = np.cumsum(used) - 1
    starts = concat_ranges(lengths_to_offsets(lengths)[:-1], np.diff(offsets), PIECE)
    letters = np.empty((num_digits, offsets[-1], PIECE), np.uint8)
    occurrences = np.zeros((num_digits, (offsets[-1] + 1) * base), np.uint64)
    bits = np.tile(
        1 << np.arange(PIECE, dtype=np.uint64), min(offsets[-1], CACHED_WORDS)
    )
    for digit in range(num_digits):
        # A line's last segment is padded with whatever follows it. This does not affect distances within the line.
        encoded = (char_codes // base**digit % base).astype(np.uint8)[characters]
        letters[digit] = sliding_window_view(encoded, PIECE)[starts]
        for start in range(0, offsets[-1], CACHED_WORDS):
            chunk = letters[digit, start : start + CACHED_WORDS]
            indices = chunk.astype(np.intp)
            indices += np.arange(start, start + len(chunk))[:, None] * base
            np.add.at(occurrences[digit], indices.ravel(), bits[: chunk.size])
    return _LineSegments(lengths, offsets, base, letters, occurrences), *np.split(
        inverse, 2
    )


def _alignment_window(
    starts: np.ndarray,
    sizes: np.ndarray,
    length_diff: np.ndarray,
    max_edits: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range of the other line that each segment can align with.

    Shifting a segment by d costs |d| edits before it and |length_diff - d| edits after it.
    """
    budget = np.maximum(max_edits, abs(length_diff))
    window_start = np.clip(starts - (budget - length_diff) // 2, 0, lengths)
    return window_start, np.clip(
        starts + sizes + (budget + length_diff) // 2, window_start, lengths
    )


def _banded_edit_distances(
    segments: _LineSegments,
    longer: np.ndarray,
    shorter: np.ndarray,
    max_edits: np.ndarray,
) -> np.ndarray:
    """Return each pair's edit distance if it is at most ``max_edits``, and otherwise some value above that limit.

    A band of diagonals, one per bit, slides down the longer line with each character of the shorter (Hyyrö, 2003).
    The distance is tracked on the target diagonal, which leads to the ends of both lines and never decreases.
    Words of the band are pruned as soon as no path can pass through them within the edit budget.
    """
    widths = segments.lengths[shorter]
    edits = segments.lengths[longer] - widths
    slack = np.maximum(max_edits - edits, 0) // 2
    # Word 0 of a band is centered on the main diagonal, and the last word reserves a guard bit.
    first_word = (STRIDE - slack) // PIECE
    last_word = (STRIDE + edits + slack + 1) // PIECE
    pair_idx, word_idx = parent_indices(
        lengths_to_offsets(last_word - first_word + 1)
    ), concat_ranges(first_word, last_word - first_word + 1)
    target_diagonal = STRIDE + edits
    rises = ALL_BITS << np.clip(STRIDE - word_idx * PIECE, 0, PIECE).view(np.uint64)
    falls, column = np.zeros_like(rises), 0
    while len(pair_idx):
        levels = _band_matches(
            segments, longer[pair_idx], shorter[pair_idx], word_idx, column
        )
        advance = _advance_bands if len(pair_idx) > FEW_WORDS else _advance_bands_bigint
        rises, falls = advance(
            levels, rises, falls, np.append(pair_idx[1:] == pair_idx[:-1], False)
        )
        diagonal_offsets = word_idx * PIECE - target_diagonal[pair_idx]
        target_words = np.flatnonzero(
            (-PIECE < diagonal_offsets) & (diagonal_offsets <= 0)
        )
        target_pairs = pair_idx[target_words]
        increments = (
            levels.take(target_words, axis=1)
            & 1 << (-diagonal_offsets[target_words]).view(np.uint64)
            == 0
        )
        edits[target_pairs] += (
            increments
            & (np.arange(column, column + STRIDE)[:, None] < widths[target_pairs])
        ).sum(axis=0)
        column += STRIDE
        extra_edits = (
            _min_extra_edits(pair_idx, diagonal_offsets, target_words, rises, falls)
            if len(target_words) < len(pair_idx)
            else 0
        )
        active = (edits[pair_idx] + extra_edits <= max_edits[pair_idx]) & (
            column < widths[pair_idx]
        )
        pair_idx, word_idx, rises, falls = (
            values[active] for values in (pair_idx, word_idx, rises, falls)
        )
    return edits


def _min_extra_edits(
    pair_idx: np.ndarray,
    diagonal_offsets: np.ndarray,
    target_words: np.ndarray,
    rises: np.ndarray,
    falls: np.ndarray,
) -> np.ndarray:
    """Return a lower bound on the additional edits needed by a path through each word, used to narrow the bands.

    ``diagonal_offsets`` gives each word's start relative to its pair's target diagonal. ``target_words`` indexes the
    word that contains that diagonal for each pair.
    """

    def sum_deltas(positive: np.ndarray, negative: np.ndarray) -> np.ndarray:
        return np.bitwise_count(positive).astype(np.int64) - np.bitwise_count(negative)

    prefix_sums = lengths_to_offsets(sum_deltas(rises, falls))
    prefix_mask = ~(ALL_BITS << (-diagonal_offsets[target_words]).view(np.uint64))
    target_sums = (
        prefix_sums[target_words]
        + sum_deltas(
            rises[target_words] & prefix_mask, falls[target_words] & prefix_mask
        )
    )[np.cumsum(change_mask(pair_idx)) - 1]
    # Later words are bounded using the preceding diagonal, which would become the guard bit and costs at most 2 less.
    earlier_bound = prefix_sums[1:] - target_sums - diagonal_offsets - PIECE
    later_bound = prefix_sums[:-1] - target_sums + diagonal_offsets - 2
    extra_edits = np.where(
        diagonal_offsets > 0, np.maximum(later_bound, 0), earlier_bound
    )
    extra_edits[target_words] = 0
    return extra_edits


def _band_matches(
    segments: _LineSegments,
    longer: np.ndarray,
    shorter: np.ndarray,
    word_idx: np.ndarray,
    column: int,
) -> np.ndarray:
    """Return each word's bitmask of matching diagonals, one row per character of the stride starting at ``column``."""
    segment_idx, shift = divmod(column - STRIDE, PIECE)
    shifts = np.arange(shift, shift + STRIDE, dtype=np.uint64)[:, None]
    covered = (
        segments.offsets[longer]
        + word_idx
        + np.array([[segment_idx], [segment_idx + 1]])
    )
    in_bounds = (covered >= segments.offsets[longer]) & (
        covered < segments.offsets[longer + 1]
    )
    table_offsets = np.where(in_bounds, covered, segments.offsets[-1]) * segments.base
    strides = segments.letters.reshape(len(segments.letters), -1, STRIDE)
    letters = strides.take(
        (segments.offsets[shorter] * PIECE + column) // STRIDE, axis=1
    ).swapaxes(1, 2)
    matches = np.empty((STRIDE, len(word_idx)), np.uint64)
    for start in range(0, len(word_idx), CACHED_WORDS):
        chunk = slice(start, start + CACHED_WORDS)
        indices = letters[:, :, chunk].astype(np.intp, order="C")
        upper, lower = (
            reduce(np.bitwise_and, map(np.take, segments.occurrences, indices + offset))
            for offset in table_offsets[:, chunk]
        )
        upper >>= shifts
        lower <<= PIECE - shifts
        np.bitwise_or(upper, lower, out=matches[:, chunk])
    return matches


def _advance_bands(
    levels: np.ndarray, rises: np.ndarray, falls: np.ndarray, continued: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Advance Myers' bit vectors by one stride and return the vertical deltas ``rises`` (VP) and ``falls`` (VN).

    ``levels`` holds the match masks on input and is overwritten with the diagonal zero-delta masks (D0).
    ``continued`` flags words whose next word is in the same band. Carries between words are propagated with a single
    big-integer addition.
    """

    def to_int(flags: np.ndarray) -> int:
        return int.from_bytes(np.packbits(flags, bitorder="little"), "little")

    carry_mask = to_int(continued)
    top_bits = continued[:-1].astype(np.uint64) << PIECE - 1
    for diag_zero in levels:
        total = diag_zero & rises
        total += rises
        if carry_mask:
            generated = to_int(total < rises) & carry_mask
            propagated = to_int(total == ALL_BITS) & carry_mask
            carries = ((generated << 1) + propagated ^ propagated).to_bytes(
                len(total) // 8 + 1, "little"
            )
            total += np.unpackbits(
                np.frombuffer(carries, np.uint8), count=len(total), bitorder="little"
            )
        total ^= rises
        total |= falls
        diag_zero |= total
        shifted = diag_zero >> 1
        if carry_mask:
            shifted[:-1] |= diag_zero[1:] * top_bits
        falls |= ~(diag_zero | rises)
        rises &= diag_zero
        rises |= ~(shifted | falls)
        falls &= shifted
    return rises, falls


def _advance_bands_bigint(
    levels: np.ndarray, rises: np.ndarray, falls: np.ndarray, continued: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`_advance_bands`, but with all words packed into one integer and guard bits separating the bands."""

    def to_int(words: np.ndarray) -> int:
        return int.from_bytes(words.tobytes(), "little")

    def to_words(values: list[int]) -> np.ndarray:
        data = b"".join(
            value.to_bytes(8 * len(continued), "little") for value in values
        )
        return np.frombuffer(data, np.uint64).reshape(len(values), -1)

    band_mask = to_int(np.where(continued, ALL_BITS, ALL_BITS >> 1))
    diag_zeros = []
    rises = to_int(rises) & band_mask
    falls = to_int(falls) & band_mask
    for matches in map(to_int, levels):
        diag_zero = ((matches & rises) + rises ^ rises | matches | falls) & band_mask
        horizontal_pos = falls | band_mask ^ (diag_zero | rises)
        shifted = diag_zero >> 1 & band_mask
        rises = diag_zero & rises | band_mask ^ (shifted | horizontal_pos)
        falls = shifted & horizontal_pos
        diag_zeros.append(diag_zero)
    levels[:] = to_words(diag_zeros)
    return tuple(to_words([rises, falls]))


def _min_substring_distances(
    occurrences: np.ndarray,
    table_offsets: np.ndarray,
    sizes: np.ndarray,
    letters: np.ndarray,
    starts: np.ndarray,
    widths: np.ndarray,
) -> np.ndarray:
    """Return each segment's minimum edit distance to any substring of its window of ``letters``.

    Uses Myers' bit-vector algorithm, vectorized across segments.
    """
    order = np.argsort(-widths)
    table_offsets = table_offsets[order]
    starts = starts[order]
    distances = sizes[order].astype(np.uint64)
    min_distances = distances.copy()
    last_rows = distances - 1
    rises = ~np.zeros_like(min_distances)
    falls = np.zeros_like(min_distances)
    for step, num_active in enumerate(
        np.searchsorted(-widths[order], -np.arange(widths.max()))
    ):
        rises = rises[:num_active]
        falls = falls[:num_active]
        distances = distances[:num_active]
        last_rows = last_rows[:num_active]
        matches = (
            occurrences.take(
                table_offsets[:num_active] + letters[step:].take(starts[:num_active])
            )
            | falls
        )
        diag_zero = ((matches & rises) + rises ^ rises) | matches
        horizontal_pos = falls | ~(diag_zero | rises)
        horizontal_neg = diag_zero & rises
        distances += (horizontal_pos >> last_rows & 1) - (
            horizontal_neg >> last_rows & 1
        )
        np.minimum(
            min_distances[:num_active], distances, out=min_distances[:num_active]
        )
        horizontal_pos <<= 1
        rises = horizontal_neg << 1 | ~(diag_zero | horizontal_pos)
        falls = diag_zero & horizontal_pos
    return min_distances[np.argsort(order)].view(np.int64)


def _code_points(lines: pa.Array, padding: int) -> np.ndarray:
    data = text_bytes(lines)[0].tobytes() + b" " * padding
    if data.isascii():
        return np.frombuffer(data, np.uint8).astype(np.uint32)
    return np.frombuffer(data.decode().encode("utf-32-le"), "<u4")


def _sliding_hashes(lines: pa.Array, ngram_size: int) -> np.ndarray:
    """Return a 32-bit hash of the n-gram starting at each character, including n-grams that cross line boundaries."""
    characters = _code_points(lines, ngram_size)
    hashes = np.zeros(len(characters) - ngram_size, np.uint32)
    for shift in range(ngram_size):
        hashes += characters[shift : shift - ngram_size]
        hashes *= NGRAM_HASH_MULTIPLIER
        hashes ^= hashes >> 15
    return hashes


def _line_ngrams(lines: pa.Array, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the line index and 32-bit hash of each character n-gram."""
    lengths = pc.utf8_length(lines).to_numpy()
    counts = np.maximum(lengths - ngram_size + 1, 0)
    return (
        parent_indices(lengths_to_offsets(counts)),
        _sliding_hashes(lines, ngram_size)[
            concat_ranges(lengths_to_offsets(lengths)[:-1], counts)
        ],
    )


def _histograms(lines: pa.Array, ngram_size: int, bits: int) -> np.ndarray:
    rows, hashes = _line_ngrams(lines, ngram_size)
    counts = np.bincount(
        rows << bits | hashes >> (32 - bits), minlength=len(lines) << bits
    )
    return counts.astype(np.int32).reshape(-1, 1 << bits)


@cache
def _deletion_weights(length: int, similarity: float) -> np.ndarray:
    """Build a hash weight matrix with one column per subsequence long enough to meet ``similarity``.

    Each retained character is weighted by its position in the subsequence.
    """
    sizes = [size for size in range(1, length + 1) if size / length >= similarity]
    subsequences = [
        list(positions)
        for size in sizes
        for positions in combinations(range(length), size)
    ]
    weights = np.zeros((length, len(subsequences)), np.uint64)
    for column, positions in enumerate(subsequences):
        weights[positions, column] = mix(np.arange(len(positions), dtype=np.uint64)) | 1
    return weights


def _minhash_bands(
    lines: pa.Array, lengths: np.ndarray, ngram_size: int, num_bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's LSH band keys and a mask of non-empty bands. Each permutation yields one MinHash per bin."""
    hashes = _sliding_hashes(lines, ngram_size)
    offsets = lengths_to_offsets(lengths)
    # Replace n-grams that cross the end of a line with its first n-gram, which does not affect the minima.
    hashes[offsets[1:, None] - np.arange(1, ngram_size)] = hashes[offsets[:-1, None]]
    multipliers = SEEDS[: BANDS * BAND_HASHES // num_bins].astype(np.uint32) | 1
    empty_sentinel = np.iinfo(np.uint32).max
    bin_offsets = (np.arange(len(lines), dtype=np.uint32) * num_bins).repeat(lengths)
    minhashes = np.full(
        (len(multipliers), len(lines) * num_bins), empty_sentinel, np.uint32
    )
    permuted = np.empty_like(hashes)
    bin_ids = np.empty_like(hashes)
    indices = np.empty(len(hashes), np.intp)
    for minima, multiplier in zip(minhashes, multipliers):
        np.right_shift(
            np.multiply(hashes, multiplier, out=permuted),
            33 - num_bins.bit_length(),
            out=bin_ids,
        )
        np.minimum.at(minima, np.add(bin_ids, bin_offsets, out=indices), permuted)
    band_words = (
        minhashes.view(np.uint64)
        .reshape(len(multipliers), len(lines), -1, BAND_HASHES // 2)
        .transpose(3, 1, 0, 2)
    )
    band_words = np.ascontiguousarray(band_words).reshape(-1, len(lines), BANDS)
    return (
        reduce(extend, band_words[1:], band_words[0] + SEEDS),
        np.bitwise_and.reduce(band_words) != ALL_BITS,
    )
