"""Words and bytes of whole Arrow columns, as numpy arrays.

A word is a run of bytes other than the space and the bytes 0x09 to 0x0D.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK = 1 << 19
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def powers(base: int, n: int) -> np.ndarray:
    """base^0 to base^(n-1) modulo 2^64."""
    out = np.ones(max(n, 1), np.uint64)
    done, step = 1, base % (1 << 64)
    while done < n:
        more = min(done, n - done)
        out[done : done + more] = out[:more] * np.uint64(step)
        done, step = done + more, step * step % (1 << 64)
    return out


class _Powers:
    """Tables of powers that grow to the longest text seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = powers(_BASE, n), powers(_BASE_INVERSE, n)
        return self.up, self.down


_powers = _Powers()


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text or binary column and its n + 1 offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = pc.fill_null(column, b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of consecutive rows: ``first`` holds the n + 1 offsets into the word arrays."""

    row: int
    data: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def row_groups(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows that hold about half a megabyte each."""
    at = 0
    while at < len(offsets) - 1:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _CHUNK, "right")) - 1)
        yield at, to
        at = to


def words(column: pa.Array, lower: bool = False) -> Iterator[Words]:
    """The words of a column, a group of whole rows at a time, with 64-bit hashes."""
    data, offsets = column_bytes(column)
    for a, b in row_groups(offsets):
        part, bounds = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        n = len(part)
        solid = ~_SPACE[part]
        before, after = np.zeros(n, bool), np.zeros(n, bool)
        before[1:], after[:-1] = solid[:-1], solid[1:]
        before[bounds[:-1][bounds[:-1] < n]] = False
        after[bounds[1:][bounds[1:] > 0] - 1] = False
        starts = np.flatnonzero(solid & ~before)
        ends = np.flatnonzero(solid & ~after) + 1
        up, down = _powers.get(n + 1)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(BYTE_CODES[_LOWER[part] if lower else part] * up[:n], out=total[1:])
        hashes = mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))
        yield Words(a, part, np.searchsorted(starts, bounds), starts, ends, hashes)


def word_hashes(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column, and how many each row has.

    Long texts are read in pieces that end at blanks, so the memory needed does
    not grow with a text's length beyond its words' hashes.
    """
    data, offsets = column_bytes(column)
    cuts = []
    for a, b in zip(offsets[:-1][np.diff(offsets) > _CHUNK], offsets[1:][np.diff(offsets) > _CHUNK]):
        at = int(a) + _CHUNK
        while at < b:
            blank = np.flatnonzero(_SPACE[data[at : min(at + 4096, b)]])
            if len(blank):
                cuts.append(at + int(blank[0]))
                at += _CHUNK
            else:
                at += 4096
    bounds = np.sort(np.concatenate([offsets, np.array(cuts, np.int64)])) if cuts else offsets
    pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(np.ascontiguousarray(bounds)), pa.py_buffer(data)])
    found = [(w.hashes, np.diff(w.first)) for w in words(pieces, lower)] or [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    hashes, counts = (np.concatenate(part) for part in zip(*found))
    # Of rows that begin at the same byte only the last can have words.
    rows = np.searchsorted(offsets[:-1], bounds[:-1], "right") - 1
    return hashes, np.bincount(rows, counts, len(column)).astype(np.int64) if len(column) else counts
