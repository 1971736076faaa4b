"""Word boundaries and word hashes of whole text columns, in numpy, straight from Arrow buffers.

A word's hash is a polynomial over its bytes modulo 2**64, taken from prefix sums, then
mixed. All texts of a slice are hashed together; no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; one longer text is a slice of its own.
SLICE_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C13)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)

#: White space as ``[\x20\x09-\x0D]``.
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
#: Everything in ASCII but digits and letters.
NON_ALPHANUMERIC = np.ones(256, bool)
NON_ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False

_LOWER = np.arange(256)
_LOWER[65:91] += 32
_LOWERED_BYTES = _BYTES[_LOWER]

_powers = {"base": np.ones(1, np.uint64), "inverse": np.ones(1, np.uint64)}


def _power(name: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the base or of its inverse, kept for the next slice."""
    if len(_powers[name]) < n:
        factor = np.full(n, _BASE if name == "base" else _INVERSE, np.uint64)
        factor[0] = 1
        _powers[name] = np.cumprod(factor, dtype=np.uint64)
    return _powers[name][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one function)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first_row, last_row, bytes, offsets)`` for runs of texts of about ``slice_bytes``.

    ``offsets`` has one entry more than the run has rows and counts from the run's start.
    Null texts have no bytes.
    """
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last, raw[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_bounds(raw: np.ndarray, offsets: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end byte of each word, and for each text the number of words before it (and the total)."""
    inside = np.zeros(len(raw) + 2, bool)
    np.logical_not(gaps[raw], out=inside[1:-1])
    starts = np.flatnonzero(inside[1:-1] & ~inside[:-2])
    ends = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
    inner = offsets[1:-1]
    cuts = inner[(inner > 0) & (inner < len(raw))]
    cuts = np.unique(cuts[inside[cuts] & inside[cuts + 1]])  # a word that runs over the end of a text is two
    if len(cuts):
        starts, ends = np.sort(np.r_[starts, cuts]), np.sort(np.r_[ends, cuts])
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word with A-Z lower-cased."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_LOWERED_BYTES[raw] * _power("base", len(raw)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power("inverse", len(raw))[starts])


def runs_of(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` consecutive words; fewer than ``n`` words give no run."""
    count = max(0, len(hashes) - n + 1)
    total = np.zeros(count, np.uint64)
    for i in range(n):
        total = mix(total + hashes[i:i + count]) if i == n - 1 else (total + hashes[i:i + count]) * _BASE
    return total
