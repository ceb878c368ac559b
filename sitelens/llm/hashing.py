"""Vectorised hashes of words and of fixed-size windows over numpy arrays.

A window's hash is a polynomial in an odd base modulo 2**64, read off a running
sum, so all windows of an array cost one pass whatever their size.
"""

from __future__ import annotations

import numpy as np

BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
# One random 64-bit value per byte; equal in every process.
BYTE_VALUES = np.random.default_rng(20180401).integers(0, 2**64, 256, dtype=np.uint64)
WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


# Longer tables of powers are made anew for each call, so that one huge text doesn't stay in memory.
KEPT_POWERS = 2**21
_POWERS: dict[int, np.ndarray] = {}


def _powers(n: int, base: int) -> np.ndarray:
    """Powers of ``base`` and of its inverse, ``n`` of each at least."""
    if base in _POWERS and _POWERS[base].shape[1] >= n:
        return _POWERS[base]
    steps = np.ones((2, 1 << n.bit_length()), dtype=np.uint64)
    steps[0, 1:], steps[1, 1:] = base, pow(base, -1, 2**64)
    np.cumprod(steps, axis=1, out=steps)
    if steps.shape[1] <= KEPT_POWERS:
        _POWERS[base] = steps
    return steps


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order; sorting is much faster here than ``np.unique``."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Per value, whether it is in ``known``."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    known = np.sort(known)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _sums(values: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Running sums of ``values`` times the powers of ``base``, and the powers of its inverse."""
    power, inverse = _powers(len(values) + 1, base)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * power[:len(values)], out=sums[1:])
    return sums, inverse


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = BASES[0]) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair; equal contents hash alike wherever they stand."""
    sums, inverse = _sums(values, base)
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def window_hashes(values: np.ndarray, size: int, base: int = BASES[0]) -> np.ndarray:
    """Hash of every run of ``size`` values; none if there are fewer."""
    n = max(len(values) - size + 1, 0)
    sums, inverse = _sums(values, base)
    return mix((sums[size:size + n] - sums[:n]) * inverse[:n])


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of bytes other than ASCII white space."""
    white = np.concatenate([[True], WHITE[data], [True]])
    edges = np.flatnonzero(white[1:] != white[:-1])
    return edges[::2], edges[1::2]


def words_of(text: str) -> np.ndarray:
    """Hashes of the words of ``text``, in order."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return span_hashes(BYTE_VALUES[data], *word_spans(data))


def numbered(values: np.ndarray) -> np.ndarray:
    """Make repeated values distinct by how often each has occurred before."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    first = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    at = np.arange(len(values))
    nth = at - np.maximum.accumulate(np.where(first, at, 0))
    out = np.empty_like(values)
    out[order] = mix(ordered + nth.astype(np.uint64) * np.uint64(BASES[1]))
    return out


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``size`` values."""
    done, out = 1, values
    while done < size:
        step = min(done, size - done)
        out = pick(out[:len(out) - step], out[step:])
        done += step
    return out


def anchors(values: np.ndarray, size: int) -> np.ndarray:
    """Positions that hold the least value of some run of ``size`` values.

    The choice depends on the run's content alone, so equal runs have equal anchors.
    """
    if len(values) < size:
        return np.empty(0, dtype=np.int64)
    least = _sliding(values, size, np.minimum)
    padded = np.concatenate([np.zeros(size - 1, np.uint64), least, np.zeros(size - 1, np.uint64)])
    return np.flatnonzero(values == _sliding(padded, size, np.maximum))
