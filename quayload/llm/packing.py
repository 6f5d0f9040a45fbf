"""Packing token ids into training sequences of a fixed length.

Each partition keeps a fixed number of open sequences.  A text longer than a
sequence first fills whole sequences of its own; what is left goes, uncut,
into the open sequence with the least room that still holds it.  When none
does, the fullest is closed and a new one opened.  Sequences still open when a
partition ends are merged in a last step, where pieces are cut to fill them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayload.llm.tokens import encode
from quayload.llm.work import saved

OPEN_SEQUENCES = 64
_PIECE = "id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary, open boolean"
_PART_BITS = 32
# Sequences of the merging step are numbered apart from those of the first one.
_MERGED = 1 << 62


class _Pieces:
    """Rows of the output, column by column."""

    def __init__(self) -> None:
        self.rows: list[tuple] = []

    def add(self, *row) -> None:
        self.rows.append(row)

    def batch(self) -> pa.RecordBatch:
        kinds = [pa.int64()] * 6 + [pa.binary(), pa.bool_()]
        columns = list(zip(*self.rows)) or [()] * 8
        self.rows = []
        names = ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids", "open"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _pack(tokenizer: str, size: int, end_id: int, n_open: int):
    def run(batches):
        number = TaskContext.get().partitionId() << _PART_BITS
        out, windows = _Pieces(), []  # of each open sequence: room left, its pieces

        def close(pieces: list, is_open: bool = False) -> None:
            nonlocal number
            at = 0
            for text, start, total, ids in pieces:
                out.add(text, start, len(ids), total, number, at, ids.tobytes(), is_open)
                at += len(ids)
            number += 1

        for whole in batches:
            for first in range(0, whole.num_rows, 2000):
                batch = whole.slice(first, 2000)
                ids, bounds = encode(batch.column("text"), tokenizer)
                ids = np.insert(ids, bounds[1:], np.uint32(end_id)).astype("<u4")
                bounds = bounds + np.arange(len(bounds))
                for text, a, b in zip(batch.column("id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                    start = a
                    while b - start >= size:
                        close([(text, start - a, b - a, ids[start : start + size])])
                        start += size
                    if start == b:
                        continue
                    need, best = b - start, None
                    for window in windows:
                        if window[0] >= need and (best is None or window[0] < best[0]):
                            best = window
                    if best is None:
                        if len(windows) >= n_open:
                            fullest = min(range(len(windows)), key=lambda i: windows[i][0])
                            close(windows.pop(fullest)[1])
                        best = [size, []]
                        windows.append(best)
                    # A copy, so that an open sequence doesn't hold the whole batch in memory.
                    best[1].append((text, start - a, b - a, ids[start:b].copy()))
                    best[0] -= need
                    if not best[0]:
                        windows = [w for w in windows if w[0]]
                        close(best[1])
                yield out.batch()
        for _, pieces in windows:
            close(pieces, True)
        yield out.batch()

    return run


def _merge(size: int):
    def run(batches):
        number, at, out = _MERGED | TaskContext.get().partitionId() << _PART_BITS, 0, _Pieces()
        for batch in batches:
            for row in batch.to_pylist():
                done = 0
                while done < row["length"]:
                    take = min(size - at, row["length"] - done)
                    out.add(row["id"], row["start"] + done, take, row["doc_tokens"], number, at, row["ids"][4 * done : 4 * (done + take)], False)
                    done, at = done + take, at + take
                    if at == size:
                        number, at = number + 1, 0
            yield out.batch()

    return run


def pack_sequences(
    docs: DataFrame, tokenizer: str, size: int = 1024, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0, open_sequences: int = OPEN_SEQUENCES
) -> DataFrame:
    """One row per piece of a text: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset``, ``ids``.

    Every text is encoded whole and ``end_id`` appended; each id lies in exactly
    one piece.  ``start`` counts the text's ids before the piece, ``offset`` the
    sequence's, without gaps.  ``ids`` holds the piece's ids as little-endian
    4-byte integers.  A null text counts as empty and holds only ``end_id``; rows
    with a null or repeated id are packed like any other.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    packed = saved(rows.mapInArrow(_pack(tokenizer, size, end_id, open_sequences), _PIECE), "pieces")
    left = packed.where("open")
    # A partition leaves a bounded number of open sequences; 64 partitions' worth go to one task.
    tasks = 1 + left.select(F.shiftright("sequence_id", _PART_BITS).alias("part")).distinct().count() // 64
    merged = left.repartition(tasks, F.shiftright("sequence_id", _PART_BITS)).sortWithinPartitions("sequence_id", "offset").mapInArrow(_merge(size), _PIECE)
    return packed.where("NOT open").unionByName(merged).drop("open").withColumnRenamed("id", id_col)
