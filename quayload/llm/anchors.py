"""Finding where long repeats can be, without comparing every position.

A window is ``length`` consecutive symbols (bytes or words) of one text.  Its
anchor is the short run of ``seed`` symbols in it with the smallest hash, so
equal windows have equal anchors in the same place.  Consecutive windows that
share an anchor form a stretch.  Two equal windows lie in stretches with the
same anchor hash: whatever else is compared, these are enough.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from quayload.llm.text import mix, powers

_BASE = 0xA0761D6478BD642F
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_LOW = np.uint64(0xFFFFFFFF)


class RunHasher:
    """Hashes of any runs of a sequence of 64-bit symbol codes."""

    _up = _down = np.ones(0, np.uint64)

    def __init__(self, codes: np.ndarray) -> None:
        n = len(codes)
        if len(RunHasher._up) < n + 1:
            RunHasher._up, RunHasher._down = powers(_BASE, n + 1), powers(_BASE_INVERSE, n + 1)
        self.total = np.zeros(n + 1, np.uint64)
        np.cumsum(codes * self._up[:n], out=self.total[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.total[ends] - self.total[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))

    @classmethod
    def forget(cls) -> None:
        """Free the tables of powers, which otherwise keep the size of the longest sequence."""
        cls._up = cls._down = np.ones(0, np.uint64)

    def fixed(self, size: int) -> np.ndarray:
        """Hashes of all runs of ``size`` symbols."""
        n = len(self.total) - size
        return mix((self.total[size:] - self.total[:n]) * self._down[:n])


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of each run of ``width`` elements."""
    n = len(x) - width + 1
    padded = np.full(-(-len(x) // width) * width, np.iinfo(x.dtype).max, x.dtype)
    padded[: len(x)] = x
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


@dataclass
class Stretches:
    """Parallel arrays: the text's number, the anchor's hash, the hash of all symbols
    covered, the first window's place in its text, and the number of windows."""

    text: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    start: np.ndarray
    windows: np.ndarray


def stretches(codes: np.ndarray, first: np.ndarray, length: int, seed: int) -> Stretches:
    """All stretches of texts whose symbols lie one after the other; ``first`` has their n + 1 offsets."""
    none = np.zeros(0, np.int64)
    if len(codes) < length:
        return Stretches(none, none.view(np.uint64), none.view(np.uint64), none, none)
    hasher = RunHasher(codes)
    seeds = hasher.fixed(seed)
    # Of equal hashes the first counts, which depends on the window's content alone.
    at = (sliding_min((seeds & ~_LOW) | np.arange(len(seeds), dtype=np.uint64), length - seed + 1) & _LOW).astype(np.int64)
    sizes = np.diff(first)
    valid = np.zeros(len(at) + 1, np.int8)
    long = sizes >= length
    valid[first[:-1][long]] = 1
    np.add.at(valid, first[1:][long] - length + 1, -1)
    inside = np.cumsum(valid[:-1]) > 0
    new = np.ones(len(at), bool)
    new[1:] = at[1:] != at[:-1]
    new[first[:-1][long]] = True
    starts = np.flatnonzero(new & inside)
    edge = np.ones(len(at) + 1, bool)
    edge[:-1] = new | ~inside
    edges = np.flatnonzero(edge)
    ends = edges[np.searchsorted(edges, starts, "right")]
    text = np.searchsorted(first, starts, "right") - 1
    return Stretches(text, seeds[at[starts]], hasher(starts, ends - 1 + length), starts - first[text], ends - starts)
