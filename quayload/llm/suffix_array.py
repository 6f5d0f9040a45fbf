"""Removing long byte strings that occur more than once in a corpus.

Windows of ``length`` bytes are grouped into stretches by their anchors (see
``anchors``).  A stretch whose whole text occurs again is settled by a count.
The others go, by anchor, to shards, and each shard gets a suffix array by
induced sorting: suffixes are classed as smaller or larger than their right
neighbour, the substrings between leftmost-smaller suffixes are sorted and
named, pairs of names are sorted until the order is clear, and all other
suffixes are induced from them in linear time.  Windows whose suffixes stand
side by side and share their first ``length`` bytes are repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayload.llm.anchors import RunHasher, stretches
from quayload.llm.text import BYTE_CODES, column_bytes, row_groups
from quayload.llm.work import saved

SEED, SHARD_BYTES = 32, 1 << 20
# Windows hashed at a time.
_HASHED = 1 << 17
_LETTERS = 258
_NONE = np.zeros(0, np.int32)


def _deal(found: np.ndarray, text: np.ndarray, to: list[list[np.ndarray]]) -> None:
    """Append the suffixes to the lists of their first letters, keeping their order."""
    letters = text[found]
    order = np.argsort(letters, kind="stable")
    found, letters = found[order], letters[order]
    cuts = [0, *(np.flatnonzero(letters[1:] != letters[:-1]) + 1).tolist(), len(found)]
    for a, b in zip(cuts[:-1], cuts[1:]):
        to[letters[a]].append(found[a:b])


def _induce(text: np.ndarray, smaller: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost-smaller ones in order."""
    seeds: list[list] = [[] for _ in range(_LETTERS)]
    ahead: list[list] = [[] for _ in range(_LETTERS)]
    behind: list[list] = [[] for _ in range(_LETTERS)]
    _deal(lms, text, seeds)
    larger = [_NONE] * _LETTERS

    def before(found: np.ndarray, small: bool) -> np.ndarray:
        found = found[found > 0] - 1
        return found[smaller[found] == small]

    def bucket(pieces: list[np.ndarray], letter: int, small: bool) -> np.ndarray:
        """The bucket's pieces, with suffixes that begin with the same letter again put behind them."""
        wave = np.concatenate(pieces) if pieces else _NONE
        done = []
        while len(wave):
            done.append(wave)
            wave = before(wave, small)
            wave = wave[text[wave] == letter]
        return np.concatenate(done) if done else _NONE

    for letter in range(_LETTERS):
        larger[letter] = bucket(ahead[letter], letter, False)
        found = before(np.concatenate([larger[letter], *seeds[letter]]), False)
        found = found[text[found] > letter]
        if len(found):
            _deal(found, text, ahead)
    behind[text[-1]].append(np.array([len(text) - 1], np.int32))
    out = []
    for letter in range(_LETTERS - 1, -1, -1):
        small = bucket(behind[letter], letter, True)
        found = before(np.concatenate([small, larger[letter][::-1]]), True)
        found = found[text[found] < letter]
        if len(found):
            _deal(found, text, behind)
        out += [small, larger[letter][::-1]]
    return np.concatenate(out)[::-1]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in the order of their first ``depth`` letters at least.

    ``text`` holds letters from 0 to 257; its last one is 0 and occurs nowhere else.
    """
    n = len(text)
    step = np.sign(np.diff(text.astype(np.int16)))
    # Among equal letters the next different one decides.
    next_step = np.where(step != 0, np.arange(n - 1), n - 1)
    next_step = np.minimum.accumulate(next_step[::-1])[::-1]
    smaller = np.ones(n, bool)
    smaller[:-1] = np.append(step, 1)[next_step] > 0
    lms = (np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1).astype(np.int32)
    if len(lms) > 1:
        hasher = RunHasher(text + np.uint64(1))
        place = np.full(n, -1, np.int32)
        place[lms] = np.arange(len(lms))
        order = place[_induce(text, smaller, lms)]
        order = order[order >= 0]
        content = hasher(lms, np.append(lms[1:] + 1, n))[order]
        del hasher
        rank = np.empty(len(lms), np.int64)
        rank[order] = np.cumsum(np.append(True, content[1:] != content[:-1]))
        names, reach = rank[order[-1]], 1
        # Each name covers two letters at least.
        while names < len(lms) and 2 * reach < depth:
            pair = rank * (names + 1)
            pair[:-reach] += rank[reach:]
            order = np.argsort(pair)
            pair = pair[order]
            rank[order] = np.cumsum(np.append(True, pair[1:] != pair[:-1]))
            names, reach = rank[order[-1]], 2 * reach
        lms = lms[np.argsort(rank, kind="stable")]
    return _induce(text, smaller, lms)


def repeated_windows(texts: pa.Array, windows: np.ndarray, length: int) -> np.ndarray:
    """For the first ``windows`` positions of each text, one after the other: whether the window there occurs again."""
    data, offsets = column_bytes(texts)
    # Letter 1 parts the texts; no window reaches it.
    text = np.insert(data.astype(np.uint16) + 2, offsets[1:], 1)
    text = np.append(text, 0).astype(np.uint16)
    starts = offsets[:-1] + np.arange(len(windows))
    ends = np.cumsum(windows)
    at = np.repeat(starts - (ends - windows), windows) + np.arange(ends[-1])
    place = np.full(len(text), -1, np.int32)
    place[at] = np.arange(len(at))
    order = place[suffix_array(text, length)]
    order = order[order >= 0]
    hasher = RunHasher(BYTE_CODES[text & 0xFF] + text)
    same = np.zeros(len(order) + 1, bool)
    for a in range(0, len(order) - 1, _HASHED):
        found = at[order[a : a + _HASHED + 1]]
        content = hasher(found, found + length)
        same[a + 1 : a + len(found)] = content[1:] == content[:-1]
    out = np.zeros(len(at), bool)
    out[order] = same[1:] | same[:-1]
    return out


def _stretches(length: int):
    def run(batches):
        for batch in batches:
            data, offsets = column_bytes(batch.column("text"))
            for a, b in row_groups(offsets):
                found = stretches(BYTE_CODES[data[offsets[a] : offsets[b]]], offsets[a : b + 1] - offsets[a], length, SEED)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(found.text + a)), *(pa.array(x.view(np.int64)) for x in (found.anchor, found.content, found.start, found.windows))],
                    ["id", "anchor", "content", "start", "windows"],
                )

    return run


def _cut(length: int):
    """The bytes of the stretches listed in ``wanted``."""

    def run(batches):
        for batch in batches:
            for text, wanted in zip(batch.column("text"), batch.column("wanted").to_pylist()):
                text = memoryview(text.as_buffer())
                wanted = [w for w in wanted if w["start"] + w["windows"] + length - 1 <= len(text)]
                columns = [[w[k] for w in wanted] for k in ("anchor", "content", "windows")]
                data = [bytes(text[w["start"] : w["start"] + w["windows"] + length - 1]) for w in wanted]
                yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), pa.array(data, pa.binary())], ["anchor", "content", "windows", "data"])

    return run


def _search(length: int):
    def run(table: pa.Table) -> pa.Table:
        windows = table.column("windows").to_numpy()
        found = repeated_windows(table.column("data"), windows, length)
        # The worker lives on for other tasks, which need no tables of this size.
        RunHasher.forget()
        text = np.repeat(np.arange(len(windows)), windows)
        edge = np.ones(len(found) + 1, bool)
        edge[1:-1] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
        edges = np.flatnonzero(edge)
        a, b = edges[:-1][found[edges[:-1]]], edges[1:][found[edges[:-1]]]
        first = (np.cumsum(windows) - windows)[text[a]]
        rows = pa.array(text[a])
        return pa.table({"anchor": table.column("anchor").take(rows), "content": table.column("content").take(rows), "a": a - first, "b": b - first})

    return run


def _remove(length: int, as_text: bool):
    def run(batches):
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
                text = memoryview(text.as_buffer()) if text.is_valid else memoryview(b"")
                kept, at, removed, runs = [], 0, 0, 0
                for a, b in sorted((s["a"], s["b"]) for s in spans or ()):
                    start, end = min(a, len(text)), min(b - 1 + length, len(text))
                    if start > at or not runs:
                        kept.append(text[at:start])
                        runs += 1
                        at = start
                    removed += max(0, end - at)
                    at = max(at, end)
                kept = b"".join([*kept, text[at:]])
                out.append((len(text), removed, runs, kept.decode("utf-8", "ignore") if as_text else kept))
            columns = list(zip(*out)) or [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string() if as_text else pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("rest"), *(pa.array(c, k) for c, k in zip(columns, kinds))], ["row", "rest", "n_bytes", "n_removed", "n_spans", "kept"]
            )

    return run


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``(id, a, b)``: windows a to b - 1 of the text occur more than once in the corpus."""
    found = saved(texts.mapInArrow(_stretches(length), "id long, anchor long, content long, start long, windows long"), "stretches")
    forms = found.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(F.struct("id", "start", "windows")).alias("at"))
    forms = saved(forms.select("anchor", "content", "n", "at.*"), "forms")
    several = forms.groupBy("anchor").agg(F.count("*").alias("forms")).where("forms > 1").select("anchor")
    unclear = forms.join(several, "anchor")
    wanted = unclear.groupBy("id").agg(F.collect_list(F.struct("anchor", "content", "start", "windows")).alias("wanted"))
    cut = saved(texts.join(wanted, "id").select("text", "wanted").mapInArrow(_cut(length), "anchor long, content long, windows long, data binary"), "unclear")
    size = cut.agg(F.coalesce(F.sum(F.length("data")), F.lit(0))).first()[0]
    shards = 1 + size // SHARD_BYTES
    partial = cut.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards))).applyInArrow(_search(length), "anchor long, content long, a long, b long")
    whole = forms.where("n > 1").select("anchor", "content", F.lit(0).cast("long").alias("a"), F.col("windows").alias("b"))
    ranges = partial.join(whole, ["anchor", "content"], "left_anti").unionByName(whole)
    return found.join(ranges, ["anchor", "content"]).select("id", (F.col("start") + F.col("a")).alias("a"), (F.col("start") + F.col("b")).alias("b"))


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400, carry: tuple[str, ...] = (), as_text: bool = False
) -> DataFrame:
    """One row per text: its id, the columns to ``carry``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``.

    Every byte covered by a string of ``length`` bytes that also starts anywhere
    else, in the same text or another, is removed; strings are judged on the
    input.  ``kept`` has the remaining bytes, or with ``as_text`` the text they
    spell, without the parts of characters that a cut has split.  Null texts
    count as empty.  A text without an id is kept whole and compared with
    nothing.  Ids should be unique: different texts with one id are cut in the
    same places.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"), F.struct(F.lit(0).alias("_"), *carry).alias("rest"))
    spans = repeated_spans(texts.where("id IS NOT NULL AND text IS NOT NULL").select("id", "text"), length)
    by_text = spans.groupBy("id").agg(F.collect_list(F.struct("a", "b")).alias("spans"))
    out = texts.join(by_text, "id", "left").select(F.col("id").alias("row"), "rest", "text", "spans")
    kinds = f"row long, rest {out.schema['rest'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept {'string' if as_text else 'binary'}"
    kept = out.mapInArrow(_remove(length, as_text), kinds)
    return kept.select(F.col("row").alias(id_col), *(F.col("rest")[c].alias(c) for c in carry), "n_bytes", "n_removed", "n_spans", "kept")
