"""Removing passages that an earlier text already has, word by word.

Windows of ``length`` words are grouped into stretches by their anchors (see
``anchors``).  A stretch that a text with a smaller id has in full is settled.
What is left of an anchor with several different stretches goes to the suffix
trees: suffixes are split by their first word, then by their second, and so
on; a prefix with a single suffix is finished, so prefixes grow only as long as
they must.  Nodes that are ``length`` words deep are the repeats, and each
knows the smallest id among its suffixes.

Stretches travel in packed arrays, a row for each task and group, and copies
within a batch are settled before anything is sent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayload.llm.anchors import stretches
from quayload.llm.text import mix, words
from quayload.llm.work import saved

SEED = 4
# Text bytes whose stretches make up one group, and suffixes in one set of trees.
GROUP_BYTES, SHARD_SUFFIXES = 24 << 20, 1 << 20
_FIELDS = ("id", "anchor", "content", "start", "windows", "settled")


def _later(ids: np.ndarray, content: np.ndarray) -> np.ndarray:
    """Which entries have content that a smaller id has too."""
    order = np.lexsort((ids, content))
    sorted_content = content[order]
    new = np.append(True, sorted_content[1:] != sorted_content[:-1])[: len(order)]
    lowest = ids[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    out = np.empty(len(ids), bool)
    out[order] = ids[order] > lowest
    return out


def _pack(length: int, groups: int):
    def run(batches):
        for batch in batches:
            texts = batch.column("id").to_numpy(zero_copy_only=False)
            found = []
            for group in words(batch.column("text")):
                s = stretches(group.hashes, group.first, length, SEED)
                found.append((texts[s.text + group.row], s.anchor, s.content, s.start.astype(np.int32), s.windows.astype(np.int16)))
            if not found:
                continue
            ids, anchor, content, start, windows = map(np.concatenate, zip(*found))
            settled = _later(ids, content)
            # Settled stretches only pass through, so they needn't meet their like.
            to = np.where(settled, mix(ids.astype(np.uint64)), mix(anchor)) % np.uint64(groups)
            order = np.argsort(to, kind="stable")
            columns = [c[order] for c in (ids, anchor, content, start, windows, settled)]
            used, cuts = np.unique(to[order], return_index=True)
            cuts = [*cuts.tolist(), len(order)]
            packed = [pa.array([c[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()) for c in columns]
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int64)), *packed], ["part", *_FIELDS])

    return run


def _settle(table: pa.Table) -> pa.Table:
    """Stretches that are repeats in full, and those that the trees must look at."""
    kinds = (np.int64, np.uint64, np.uint64, np.int32, np.int16, bool)
    ids, anchor, content, start, windows, settled = (
        np.concatenate([np.frombuffer(v.as_buffer(), kind) for v in table.column(name)]) for name, kind in zip(_FIELDS, kinds)
    )
    at = np.flatnonzero(~settled)
    done = settled.copy()
    done[at] = _later(ids[at], content[at])
    at = np.flatnonzero(~done)
    order = at[np.lexsort((content[at], anchor[at]))]
    new_anchor = np.append(True, anchor[order][1:] != anchor[order][:-1])[: len(order)]
    new_form = new_anchor | np.append(True, content[order][1:] != content[order][:-1])[: len(order)]
    forms = np.bincount(np.cumsum(new_anchor) - 1, new_form) if len(order) else np.zeros(0)
    unclear = order[forms[np.cumsum(new_anchor) - 1] > 1] if len(order) else order
    rows = np.concatenate([np.flatnonzero(done), unclear])
    known = np.arange(len(rows)) < done.sum()
    return pa.table(
        {"id": ids[rows], "start": start[rows].astype(np.int64), "windows": windows[rows].astype(np.int64), "anchor": pa.array(anchor[rows].view(np.int64), mask=known)}
    )


def _suffixes(length: int):
    """The word hashes of the stretches listed in ``wanted``."""

    def run(batches):
        for batch in batches:
            wanted = batch.column("wanted").to_pylist()
            out = []
            for group in words(batch.column("text")):
                for i in range(len(group.first) - 1):
                    first, last = int(group.first[i]), int(group.first[i + 1])
                    for w in wanted[group.row + i]:
                        a = first + w["start"]
                        if a + w["windows"] + length - 1 > last:
                            continue
                        out.append((w["anchor"], batch.column("id")[group.row + i].as_py(), w["start"], w["windows"], group.hashes[a : a + w["windows"] + length - 1].tobytes()))
            columns = list(zip(*out)) or [()] * 5
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["anchor", "id", "start", "windows", "data"])

    return run


def repeated_suffixes(codes: np.ndarray, at: np.ndarray, ids: np.ndarray, length: int) -> np.ndarray:
    """Which suffixes, starting at ``at``, share ``length`` words with one of a smaller id."""
    node, left = np.zeros(len(at), np.int64), np.arange(len(at))
    for depth in range(length):
        order = np.lexsort((codes[at[left] + depth], node))
        left, node, word = left[order], node[order], codes[at[left[order]] + depth]
        new = np.append(True, (node[1:] != node[:-1]) | (word[1:] != word[:-1]))[: len(left)]
        node = np.cumsum(new) - 1
        several = np.bincount(node, minlength=1)[node] > 1
        left, node = left[several], node[several]
    out = np.zeros(len(at), bool)
    if len(left):
        lowest = np.full(node.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(lowest, node, ids[left])
        out[left] = ids[left] > lowest[node]
    return out


def _grow(length: int):
    def run(table: pa.Table) -> pa.Table:
        ids, start, windows = (table.column(c).to_numpy() for c in ("id", "start", "windows"))
        codes = np.concatenate([np.frombuffer(v.as_buffer(), np.uint64) for v in table.column("data")])
        sizes = windows + length - 1
        row = np.repeat(np.arange(len(ids)), windows)
        inside = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        found = repeated_suffixes(codes, (np.cumsum(sizes) - sizes)[row] + inside, ids[row], length)
        return pa.table({"id": ids[row[found]], "start": start[row[found]] + inside[found], "windows": np.ones(found.sum(), np.int64)})

    return run


def _remove(length: int):
    def run(batches):
        for batch in batches:
            spans, out = batch.column("spans").to_pylist(), []
            for group in words(batch.column("text")):
                data = group.data.tobytes()
                for i in range(len(group.first) - 1):
                    a, b = int(group.first[i]), int(group.first[i + 1])
                    change = np.zeros(b - a + 1, np.int64)
                    for span in spans[group.row + i] or ():
                        change[min(span["start"], b - a)] += 1
                        change[min(span["start"] + span["windows"] + length - 1, b - a)] -= 1
                    keep = np.flatnonzero(np.cumsum(change)[:-1] == 0) + a
                    kept = b" ".join([data[s:e] for s, e in zip(group.starts[keep].tolist(), group.ends[keep].tolist())])
                    out.append((b - a, b - a - len(keep), kept))
            columns = list(zip(*out)) or [()] * 3
            kinds = (pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("row"), *(pa.array(c, k) for c, k in zip(columns, kinds))], ["row", "n_words", "n_removed", "kept"])

    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 13) -> DataFrame:
    """One row per text: its id, ``n_words``, ``n_removed`` and ``kept`` (remaining words, joined by one space).

    Every word covered by ``length`` consecutive words that also occur in a text
    with a smaller id is removed; passages are judged on the input, so the first
    text that has one keeps it.  Null texts count as empty.  A text without an
    id is kept whole and compared with nothing.  Ids should be unique: different
    texts with one id are cut in the same places.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known = texts.where("id IS NOT NULL AND text IS NOT NULL")
    groups = 1 + known.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] // GROUP_BYTES
    packed = known.mapInArrow(_pack(length, groups), "part long, " + ", ".join(f"{f} binary" for f in _FIELDS))
    found = saved(packed.groupBy("part").applyInArrow(_settle, "id long, start long, windows long, anchor long"), "stretches")
    unclear = found.where("anchor IS NOT NULL")
    wanted = unclear.groupBy("id").agg(F.collect_list(F.struct("anchor", "start", "windows")).alias("wanted"))
    shards = 1 + unclear.agg(F.coalesce(F.sum("windows"), F.lit(0))).first()[0] // SHARD_SUFFIXES
    suffixes = known.join(wanted, "id").mapInArrow(_suffixes(length), "anchor long, id long, start long, windows long, data binary")
    deep = suffixes.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards))).applyInArrow(_grow(length), "id long, start long, windows long")
    spans = found.where("anchor IS NULL").drop("anchor").unionByName(deep).groupBy("id").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    out = texts.join(spans, "id", "left").select(F.col("id").alias("row"), "text", "spans")
    return out.mapInArrow(_remove(length), "row long, n_words long, n_removed long, kept binary").withColumnRenamed("row", id_col)
