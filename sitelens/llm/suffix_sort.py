"""Induced sorting of suffixes with queues that spill to disk.

Suffixes are sorted as far as their first ``depth`` bytes.  A suffix that is
smaller than the one before it and the one after it in its run (LMS) is placed
first; all others are induced from their right neighbour, one leading byte at a
time.  The order of the LMS suffixes comes from the same induction applied to
their substrings, named and joined in doubling steps.
"""

from __future__ import annotations

import tempfile

import numpy as np

from sitelens.llm.hashing import span_hashes

# Positions that the queues of one sort keep in memory; the rest waits on disk.
IN_MEMORY = 8_000_000


class ByteQueues:
    """A priority queue of positions by leading byte; equal bytes leave in order of arrival."""

    def __init__(self, limit: int = IN_MEMORY):
        self.waiting: list[list] = [[] for _ in range(256)]
        self.limit, self.held, self.file = limit, 0, None

    def push(self, text: np.ndarray, positions: np.ndarray) -> None:
        lead = text[positions]
        order = np.argsort(lead, kind="stable")
        sizes = np.bincount(lead, minlength=256)
        ends = np.cumsum(sizes)
        positions = positions[order]
        for byte in np.flatnonzero(sizes).tolist():
            self._keep(byte, positions[ends[byte] - sizes[byte]:ends[byte]])

    def _keep(self, byte: int, part: np.ndarray) -> None:
        if self.held + len(part) > self.limit:
            self.file = self.file or tempfile.TemporaryFile()
            self.file.seek(0, 2)
            self.waiting[byte].append((self.file.tell(), len(part)))
            self.file.write(part.tobytes())
        else:
            self.waiting[byte].append(part)
            self.held += len(part)

    def pop(self, byte: int) -> np.ndarray:
        parts = []
        for part in self.waiting[byte]:
            if isinstance(part, tuple):
                self.file.seek(part[0])
                part = np.frombuffer(self.file.read(8 * part[1]), dtype=np.int64)
            else:
                self.held -= len(part)
            parts.append(part)
        self.waiting[byte] = []
        return np.concatenate(parts) if parts else np.empty(0, dtype=np.int64)


def _induce(text: np.ndarray, small: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the LMS suffixes in order; ``small`` marks those below their right neighbour."""
    seeds = ByteQueues()
    seeds.push(text, lms)
    larger = ByteQueues()
    # The suffix of the last byte has no right neighbour to come from.
    larger.push(text, np.array([len(text) - 1]))
    upward: list[np.ndarray] = []

    def left_of(positions: np.ndarray, is_small: bool) -> np.ndarray:
        before = positions[positions > 0] - 1
        return before[small[before] == is_small]

    for byte in range(256):
        rows, wave = [], larger.pop(byte)
        while len(wave):
            rows.append(wave)
            before = left_of(wave, False)
            same = text[before] == byte
            larger.push(text, before[~same])
            wave = before[same]
        upward.append(np.concatenate(rows) if rows else wave)
        larger.push(text, left_of(seeds.pop(byte), False))
    smaller = ByteQueues()
    out: list[np.ndarray] = []
    for byte in range(255, -1, -1):
        rows, wave = [], smaller.pop(byte)
        while len(wave):
            rows.append(wave)
            before = left_of(wave, True)
            same = text[before] == byte
            smaller.push(text, before[~same])
            wave = before[same]
        out.extend(rows)
        down = upward[byte][::-1]
        out.append(down)
        smaller.push(text, left_of(down, True))
    return np.concatenate(out)[::-1]


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` (bytes) ordered by the ``depth`` bytes from there on; equal ones in any order."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    # A run of equal bytes takes its type from the first different byte after it.
    rises = np.zeros(n, dtype=bool)
    change = np.flatnonzero(text[1:] != text[:-1])
    rises[change] = text[change] < text[change + 1]
    following = np.repeat(np.arange(len(change) + 1), np.diff(np.concatenate([[-1], change, [n - 1]])))
    small = np.append(rises, False)[np.append(change, n)[following]]
    lms = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(lms) > 1:
        order = _induce(text, small, lms)
        is_lms = np.zeros(n, dtype=bool)
        is_lms[lms] = True
        order = order[is_lms[order]]
        ends = np.minimum(np.append(lms[1:], n - 1)[np.searchsorted(lms, order)] + 1, n)
        same = span_hashes(text.astype(np.uint64) + np.uint64(1), order, ends)
        names = np.empty(n, dtype=np.int64)
        names[order] = np.cumsum(np.concatenate([[0], same[1:] != same[:-1]]))
        rank, step = names[lms] + 1, 1
        # A substring has at least two bytes, so `depth` bytes lie within depth / 2 of them.
        while step <= depth // 2 and rank.max() < len(rank):
            further = np.append(rank[step:], np.zeros(min(step, len(rank)), dtype=np.int64))
            rank = np.unique(rank * (len(rank) + 1) + further, return_inverse=True)[1] + 1
            step *= 2
        lms = lms[np.argsort(rank, kind="stable")]
    return _induce(text, small, lms)


def repeats_previous(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix in ``order``, whether it shares its first ``depth`` bytes with the one before it."""
    padded = np.concatenate([text, np.zeros(depth + 8, dtype=np.uint8)])
    words = np.ndarray((len(padded) - 7,), dtype=np.uint64, buffer=padded, strides=(1,))
    same = np.ones(len(order), dtype=bool)
    same[:1] = False
    for at in [*range(0, depth - 7, 8), max(depth - 8, 0)]:
        here = words[order + at]
        same[1:] &= here[1:] == here[:-1]
    return same
