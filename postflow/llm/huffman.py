"""Canonical length-limited Huffman codes, packed and unpacked with numpy.

Lengths come from the package-merge algorithm (Larmore and Hirschberg, "A
Fast Algorithm for Optimal Length-Limited Huffman Codes", 1990).  Codes are
canonical: shorter codes first, and by id within a length, so a table of
lengths is all that a reader needs.
"""

from __future__ import annotations

import numpy as np

from postflow.llm.arrow import starts_of

MAX_BITS = 18
# Ids between two bit-offset checkpoints; a reader starts at any of them.
CHECKPOINT = 256


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``max_bits`` for symbols of these counts.

    Symbols that never occur get length 0, a lone symbol length 1."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} symbols don't fit codes of {max_bits} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.int64)
    levels, packages = [], np.empty(0, np.int64)
    for _ in range(max_bits):
        both = np.concatenate([leaves, packages])
        rank = np.argsort(both, kind="stable")
        levels.append(rank < len(leaves))
        both = both[rank]
        pairs = len(both) // 2
        packages = both[:2 * pairs:2] + both[1:2 * pairs:2]
    taken = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        symbols = int(is_leaf[:taken].sum())
        lengths[order[:symbols]] += 1
        taken = 2 * (taken - symbols)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each symbol, in its low bits."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    width = int(lengths.max(initial=1))
    spans = np.int64(1) << (width - lengths[order].astype(np.int64))
    codes = np.zeros(len(lengths), np.uint32)
    codes[order] = starts_of(spans) >> (width - lengths[order].astype(np.int64))
    return codes


class Coder:
    """Encodes and decodes many runs of ids at once, each from its own byte on."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.codes = canonical_codes(lengths).astype(np.uint64)
        self.width = int(lengths.max(initial=1))
        # For every window of ``width`` bits: the id it starts with, and its length.
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        spans = 1 << (self.width - self.lengths[order])
        table = np.zeros(1 << self.width, np.uint32)
        table[:spans.sum()] = np.repeat(order.astype(np.uint32) << 5 | lengths[order], spans)
        self.table = table

    def encode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(bytes, bytes of each run, checkpoints, checkpoints of each run).

        ``counts`` cuts ``ids`` into runs.  A checkpoint is the bit offset,
        from its run's first byte, of every CHECKPOINT-th id."""
        size = self.lengths[ids]
        before = np.concatenate([[0], np.cumsum(size)])
        first = starts_of(counts)
        n_bytes = (before[first + counts] - before[first] + 7) // 8
        shift = 8 * starts_of(n_bytes) - before[first]
        at = before[:-1] + np.repeat(shift, counts)
        total = int(n_bytes.sum())
        out = np.zeros(total // 4 + 3, np.uint64)
        if len(ids):
            # Each code in a window of 64 bits from its 32-bit word on; codes share
            # no bits, so adding up those of a word puts them together.
            word = at >> 5
            window = self.codes[ids] << (64 - size - (at & 31)).astype(np.uint64)
            first_in = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            both = np.add.reduceat(window, first_in)
            out[word[first_in]] += both >> np.uint64(32)
            out[word[first_in] + 1] += both & np.uint64(0xFFFFFFFF)
        out = out.astype(">u4").view(np.uint8)[:total]
        marks = -(-counts // CHECKPOINT)
        place = np.repeat(first - CHECKPOINT * starts_of(marks), marks) + CHECKPOINT * np.arange(marks.sum())
        return out, n_bytes, before[place] - np.repeat(before[first], marks), marks

    def decode(self, data: np.ndarray, n_bytes: np.ndarray, counts: np.ndarray,
               checkpoints: np.ndarray) -> np.ndarray:
        """The ids of all runs; every stretch between checkpoints is read in step."""
        marks = -(-counts // CHECKPOINT)
        at = checkpoints.astype(np.int64) + 8 * np.repeat(starts_of(n_bytes), marks)
        number = np.arange(marks.sum()) - np.repeat(starts_of(marks), marks)
        left = np.minimum(np.repeat(counts, marks) - CHECKPOINT * number, CHECKPOINT)
        place = starts_of(left)
        out = np.empty(int(counts.sum()), np.uint32)
        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        windows = np.ndarray(len(data) + 1, ">u4", padded, strides=(1,))
        order = np.argsort(-left, kind="stable")  # finished stretches drop off the end
        at, place, left = at[order], place[order], left[order]
        drop = np.uint32(32 - self.width)
        going = np.searchsorted(-left, -np.arange(CHECKPOINT), side="left")
        for step in range(int(left.max(initial=0))):
            n = going[step]
            a = at[:n]
            window = windows[a >> 3].astype(np.uint32) << (a & 7).astype(np.uint32)
            found = self.table[window >> drop]
            out[place[:n] + step] = found >> 5
            a += found & 31
        return out
