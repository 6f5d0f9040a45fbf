"""Token ids of whole Arrow columns with a tokenizer file.

Byte-level tokenizers never join a blank with what stands before it, nor a
letter with the comma or full stop after it, so a text may be cut there.  Most
pieces come again and again: each worker remembers the ids of recent ones by
their 64-bit hashes, and only the others are encoded.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quayload.llm.anchors import RunHasher
from quayload.llm.text import BYTE_CODES, column_bytes, row_groups

_ENCODED, _JOINED, _GATHERED = 200, 100, 1 << 17
# Beside a piece like this, a line feed is a token of its own.
_WORD = re.compile(r" ?\S+")
# Places for remembered pieces, and the number of ids after which all are forgotten.
_SLOT_BITS, _REMEMBERED = 21, 1 << 23
_WIDE_BLANKS = r"[\x{85}\x{A0}\x{1680}\x{180E}\x{2000}-\x{200F}\x{2028}-\x{202F}\x{205F}\x{3000}\x{FEFF}]"
_BLANK, _LETTER, _POINT = (np.zeros(256, bool) for _ in range(3))
_BLANK[[*range(0x09, 0x0E), *range(0x1C, 0x21)]] = True
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_POINT[[*b".,"]] = True


@lru_cache(maxsize=4)
def load(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


class _Remembered:
    """Ids of pieces, found by hash; a piece takes the place of an older one with the same slot."""

    def __init__(self) -> None:
        self.hashes = np.zeros(1 << _SLOT_BITS, np.uint64)
        self.entries = np.full(1 << _SLOT_BITS, -1, np.int32)
        self.ids, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Each piece's entry, or -1."""
        slots = hashes >> np.uint64(64 - _SLOT_BITS)
        return np.where(self.hashes[slots] == hashes, self.entries[slots], -1)

    def add(self, hashes: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The new pieces' entries."""
        entries = np.arange(len(self.bounds) - 1, len(self.bounds) - 1 + len(hashes), dtype=np.int32)
        slots = hashes >> np.uint64(64 - _SLOT_BITS)
        self.hashes[slots], self.entries[slots] = hashes, entries
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(lengths)])
        self.ids = np.concatenate([self.ids, ids])
        return entries


@lru_cache(maxsize=1)
def _remembered(path: str) -> _Remembered:
    return _Remembered()


def _encoded(pieces: list[str], words: int, path: str) -> tuple[np.ndarray, np.ndarray]:
    """All pieces' ids in one array, and how many each has.

    The first ``words`` pieces are encoded many at a time with line feeds
    between them, which costs half as much as one by one.
    """
    tokenizer = load(path)
    line = tokenizer.encode("\n", add_special_tokens=False).ids
    size = _JOINED if len(line) == 1 else 1
    groups = [pieces[i : min(i + size, words)] for i in range(0, words, size)] + [[p] for p in pieces[words:]]
    ids, lengths = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
    for at in range(0, len(groups), _ENCODED):
        some = groups[at : at + _ENCODED]
        for group, coded in zip(some, tokenizer.encode_batch_fast(["\n".join(g) for g in some], add_special_tokens=False)):
            found = np.array(coded.ids, np.uint32)
            between = found == line[0] if len(group) > 1 else np.zeros(len(found), bool)
            ends = np.flatnonzero(np.append(between, True))
            if len(ends) != len(group):
                raise ValueError(f"{path} joins line feeds with words, so it isn't a byte-level tokenizer")
            ids.append(found[~between])
            lengths.append(np.diff(ends, prepend=-1) - 1)
    return np.concatenate(ids), np.concatenate(lengths)


def _cuts(data: np.ndarray, first: np.ndarray, wide: np.ndarray) -> np.ndarray:
    """Where the pieces of texts that lie one after the other begin.

    ``wide`` marks texts with blanks of several bytes, which aren't told from letters here.
    """
    solid, letter = ~_BLANK[data], _LETTER[data]
    if wide.any():
        solid &= (data < 0x80) | ~np.repeat(wide, np.diff(first))
    cut = np.zeros(len(data), bool)
    cut[1:] = solid[:-1] & (data[1:] == 0x20) | letter[:-1] & _POINT[data[1:]]
    # A single line feed between words is a piece of its own.
    lines = np.flatnonzero(data[1:-1] == 0x0A) + 1
    lines = lines[(letter | _POINT[data])[lines - 1] & letter[lines + 1]]
    cut[lines] = cut[lines + 1] = True
    cut[first[:-1][np.diff(first) > 0]] = True
    return np.flatnonzero(cut)


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + length]``, one after the other."""
    out, at = np.empty(int(lengths.sum()), values.dtype), 0
    # A part at a time, since the places take several times the memory of the values.
    for a in range(0, len(starts), _GATHERED):
        size = lengths[a : a + _GATHERED]
        ends = np.cumsum(size)
        to = at + int(ends[-1])
        out[at:to] = values[np.repeat(starts[a : a + _GATHERED] - (ends - size), size) + np.arange(to - at)]
        at = to
    return out


def encode(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """All texts' ids in one array, and each text's offset (n + 1 of them); null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    data, offsets = column_bytes(texts)
    wide = pc.fill_null(pc.match_substring_regex(texts, _WIDE_BLANKS), False).to_numpy(zero_copy_only=False)
    starts, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for a, b in row_groups(offsets):
        part = data[offsets[a] : offsets[b]]
        if len(part):
            found = _cuts(part, offsets[a : b + 1] - offsets[a], wide[a:b])
            hashes.append(RunHasher(BYTE_CODES[part])(found, np.append(found[1:], len(part))))
            starts.append(found + offsets[a])
    starts, hashes = np.concatenate(starts), np.concatenate(hashes)
    if len(_remembered(path).ids) > _REMEMBERED:
        _remembered.cache_clear()
    known = _remembered(path)
    entries = known.find(hashes)
    new = np.flatnonzero(entries < 0)
    if len(new):
        different, one, at = np.unique(hashes[new], return_index=True, return_inverse=True)
        ends, whole = np.append(starts[1:], len(data)), memoryview(data)
        pieces = [str(whole[a:b], "utf-8") for a, b in zip(starts[new[one]].tolist(), ends[new[one]].tolist())]
        odd = np.array([_WORD.fullmatch(p) is None for p in pieces])
        order = np.argsort(odd, kind="stable")
        added = np.empty(len(pieces), np.int32)
        added[order] = known.add(different[order], *_encoded([pieces[i] for i in order], len(odd) - int(odd.sum()), path))
        entries[new] = added[at]
    lengths = np.diff(known.bounds)[entries]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return gather(known.ids, known.bounds[entries], lengths), ends[np.searchsorted(starts, offsets)]
