"""Streaming transducers for byte-pair encoding (BPE): symbols to tokens, and tokens to text."""

import codecs
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from tabaudit.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    text_bytes,
)

CHUNK_SYMBOLS = 4096

Merge = tuple[int, int, int]


class MergeTransducer:
    """Applies a ranked list of merges ``(left, right, merged)`` to symbol streams, using constant memory per stream.

    Future input can only change tokens within ``lookahead`` symbols of the end of the buffer (Berglund and van der
    Merwe, "Formalizing BPE Tokenization", 2023). A change starts at the end and propagates left by one token whenever
    a merge joins that token to its affected neighbour, with each step requiring a later merge. The longest such
    chain determines the lookahead. Each word is a separate stream, and many words are processed in lockstep.
    """

    def __init__(self, merges: Sequence[Merge]):
        token_ranks = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
        widths: dict[int, int] = {}
        lookaheads: dict[int, int] = {}
        for rank, (left, right, merged) in enumerate(merges):
            if max(token_ranks.get(left, -1), token_ranks.get(right, -1)) >= rank:
                raise ValueError(
                    f"merge {rank} uses a token that a later merge makes, so no lookahead suffices"
                )
            widths[merged] = widths.get(left, 1) + widths.get(right, 1)
            lookaheads[left] = max(
                lookaheads.get(left, 0), lookaheads.get(right, 0) + widths.get(left, 1)
            )
            lookaheads[merged] = max(lookaheads.get(merged, 0), lookaheads[left])
        self.lookahead = max(lookaheads.values(), default=0)
        left_ids, right_ids, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._widths = np.array(
            [widths.get(token, 1) for token in range(max(widths, default=0) + 2)]
        )
        # The last entry is a sentinel for pairs with no merge rule.
        pairs = np.append(left_ids << 32 | right_ids, np.iinfo(np.int64).max)
        self._ranks = np.argsort(pairs, kind="stable").astype(np.int32)
        self._pairs = pairs[self._ranks]

    def step(
        self, buffers: np.ndarray, offsets: np.ndarray, is_final: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the stable tokens in each buffer, their stream indices, and the symbol count consumed per stream."""
        tokens, streams = self._merge(
            buffers.astype(np.int32), parent_indices(offsets).astype(np.int32)
        )
        widths = self._widths.take(tokens, mode="clip")
        stable = (
            np.cumsum(widths) <= (offsets[1:] - self.lookahead * ~is_final)[streams]
        )
        consumed = np.bincount(streams[stable], widths[stable], len(is_final)).astype(
            np.int64
        )
        return tokens[stable], streams[stable], consumed

    def transduce(
        self, symbols: np.ndarray, offsets: np.ndarray, chunk_size: int = CHUNK_SYMBOLS
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode complete words as tokens and offsets, buffering one chunk plus the lookahead per word at a time."""
        buffer_size = max(chunk_size, self._widths.max()) + self.lookahead
        positions, ends = offsets[:-1].copy(), offsets[1:]
        emitted = []
        while len(words := np.flatnonzero(positions < ends)):
            remaining = ends[words] - positions[words]
            sizes = np.minimum(remaining, buffer_size)
            buffers = symbols[concat_ranges(positions[words], sizes)]
            tokens, streams, consumed = self.step(
                buffers, lengths_to_offsets(sizes), remaining == sizes
            )
            emitted.append((tokens, words[streams]))
            positions[words] += consumed
        tokens, words = _sort_by_stream(emitted)
        return tokens, np.searchsorted(words, np.arange(len(offsets)))

    def _merge(
        self, tokens: np.ndarray, streams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each buffer as complete input, applying merges in rank order and breaking ties left to right."""
        no_merge_rank = len(self._merged)
        ranks = np.empty(len(tokens), np.int32)
        stale = np.ones(len(tokens), bool)
        finished = []
        while len(tokens):
            starts = run_starts(streams)
            indices = np.flatnonzero(stale[:-1])
            pairs = tokens[indices].astype(np.int64) << 32 | tokens[indices + 1]
            rows = np.searchsorted(self._pairs, pairs)
            ranks[indices] = np.where(
                self._pairs[rows] == pairs, self._ranks[rows], no_merge_rank
            )
            ranks[starts - 1] = no_merge_rank
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(tokens))
            )
            active = min_ranks != no_merge_rank
            finished.append((tokens[~active], streams[~active]))

            indices = np.flatnonzero(active & (ranks == min_ranks))
            # Pairs overlap in a run of identical tokens, so merge every other pair.
            indices = indices[
                (
                    indices
                    - np.maximum.accumulate(
                        indices * (np.diff(indices, prepend=-2) > 1)
                    )
                )
                % 2
                == 0
            ]
            tokens[indices], active[indices + 1] = self._merged[ranks[indices]], False
            stale = np.zeros(len(tokens), bool)
            stale[indices] = stale[indices - 1] = True
            remaining = np.flatnonzero(active)
            tokens = tokens[remaining]
            streams = streams[remaining]
            ranks = ranks[remaining]
            stale = stale[remaining]
        return _sort_by_stream(finished)


def _sort_by_stream(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    tokens, streams = (
        np.concatenate([np.zeros(0, np.int32), *(part[i] for part in parts)])
        for i in (0, 1)
    )
    order = np.argsort(streams, kind="stable")
    return tokens[order], streams[order]


def decode_stream(
    chunks: Iterable[pa.Array], token_bytes: pa.Array, separator_bytes: int = 0
) -> Iterator[str]:
    """Incrementally decode chunks of token ids to text, emitting each character once its last byte arrives.

    ``token_bytes`` maps each id to its bytes, prefixed with a separator that is stripped from the first token. The only
    state is whether a token has been seen and up to three bytes of a partial character. Invalid bytes become U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for token_ids in chunks:
        data, _ = text_bytes(token_bytes.take(token_ids))
        yield decoder.decode(data[separator_bytes:].tobytes())
        if len(token_ids):
            separator_bytes = 0
    yield decoder.decode(b"", final=True)
