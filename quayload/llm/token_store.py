"""Token files: one long array of ids with Elias-Fano coded text boundaries.

A token file is a Parquet folder, so any store that Spark writes to can hold
it.  Each row is a block of consecutive texts in ascending id order:

- ``part``, ``block``: the block's place in the file;
- ``first``: ids before the block in its part;
- ``n_ids``, ``n_texts``, ``width``: number of ids and texts, bytes per id (2 or 4, little-endian);
- ``ids``: all ids, concatenated;
- ``low_bits``, ``low``, ``high``: the texts' end offsets in Elias-Fano form: the
  lowest ``low_bits`` bits of each, packed, and the rest in unary as a bit map;
- ``text_ids``: the texts' own ids.

The boundaries take about two bits a text plus the logarithm of its mean
length, and ``select`` finds the k-th without decoding the others.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayload.llm.tokens import encode

BLOCK_IDS = 1 << 20
# Texts encoded at a time, which bounds what a worker holds.
SLICE = 500
# Parts of a file whose offsets are sent to every executor, some 12 bytes each.
BROADCAST_PARTS = 100_000
_SCHEMA = "part int, block int, first long, n_ids long, n_texts long, width int, ids binary, low_bits int, low binary, high binary, text_ids array<long>"
_TEXTS = "id long, start long, n_tokens long, ids binary"
_SAMPLE = 256


@dataclass
class EliasFano:
    """A non-decreasing sequence of non-negative integers."""

    n: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def pack(cls, values: np.ndarray) -> EliasFano:
        n, top = len(values), int(values[-1]) if len(values) else 0
        bits = max(0, (top // max(n, 1)).bit_length() - 1)
        low = np.packbits((values[:, None] >> np.arange(bits)) & 1, bitorder="little") if bits else np.zeros(0, np.uint8)
        marks = np.zeros((top >> bits) + n + 1, np.uint8)
        marks[(values >> bits) + np.arange(n)] = 1
        return cls(n, bits, low, np.packbits(marks, bitorder="little"))

    @classmethod
    def read(cls, row: dict) -> EliasFano:
        return cls(row["n_texts"], row["low_bits"], np.frombuffer(row["low"], np.uint8), np.frombuffer(row["high"], np.uint8))

    def _low(self, k: np.ndarray) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(len(k), np.int64)
        at = k[:, None] * self.low_bits + np.arange(self.low_bits)
        return (((self.low[at >> 3] >> (at & 7)) & 1).astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)

    def all(self) -> np.ndarray:
        marks = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.n]
        k = np.arange(self.n)
        return ((marks - k) << self.low_bits) | self._low(k)

    def selector(self):
        """``select(k)``: the k-th value, from every 256th mark's byte and a short scan."""
        ones = np.cumsum(np.bitwise_count(self.high), dtype=np.int64)
        hints = np.searchsorted(ones, np.arange(0, self.n, _SAMPLE), "right")

        def select(k: int) -> int:
            if not 0 <= k < self.n:
                raise IndexError(k)
            byte = int(hints[k // _SAMPLE])
            while ones[byte] <= k:
                byte += 1
            skip = k - (int(ones[byte - 1]) if byte else 0)
            mark = 8 * byte + int(np.flatnonzero(np.unpackbits(self.high[byte : byte + 1], bitorder="little"))[skip])
            return ((mark - k) << self.low_bits) | int(self._low(np.array([k]))[0])

        return select


def _write(tokenizer: str, end_id: int, block_ids: int):
    def block(part: int, number: int, first: int, texts: list, parts: list, lengths: list) -> pa.RecordBatch:
        ids = np.concatenate(parts)
        width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
        ends = EliasFano.pack(np.cumsum(np.concatenate(lengths)))
        row = {
            "part": part, "block": number, "first": first, "n_ids": len(ids), "n_texts": ends.n, "width": width, "ids": ids.astype(f"<u{width}").tobytes(),
            "low_bits": ends.low_bits, "low": ends.low.tobytes(), "high": ends.high.tobytes(), "text_ids": [x for t in texts for x in t],
        }
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], list(row))

    def run(batches):
        part, number, first, held = TaskContext.get().partitionId(), 0, 0, 0
        texts, parts, lengths = [], [], []
        for whole in batches:
            for at in range(0, whole.num_rows, SLICE):
                batch = whole.slice(at, SLICE)
                ids, bounds = encode(batch.column("text"), tokenizer)
                texts.append(batch.column("id").to_pylist())
                parts.append(np.insert(ids, bounds[1:], np.uint32(end_id)))
                lengths.append(np.diff(bounds) + 1)
                held += len(parts[-1])
                if held >= block_ids:
                    yield block(part, number, first, texts, parts, lengths)
                    number, first, held = number + 1, first + held, 0
                    texts, parts, lengths = [], [], []
        if texts:
            yield block(part, number, first, texts, parts, lengths)

    return run


def write_token_file(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0, block_ids: int = BLOCK_IDS) -> None:
    """Encode every text, append ``end_id``, and write all ids in ascending order of the texts' ids.

    Null texts count as empty and hold only ``end_id``; a null id sorts first;
    texts with equal ids follow each other in the order of the texts.  ``path``
    must not exist yet.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(_write(tokenizer, end_id, block_ids), _SCHEMA).write.parquet(path)


def _rows(batches):
    """The file's blocks one at a time, since each holds about a million ids."""
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]
            pa.default_memory_pool().release_unused()


def _read(batches):
    for row in _rows(batches):
        ends = EliasFano.read(row).all()
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4")
        data = pa.Array.from_buffers(
            pa.large_binary(), len(ends), [None, pa.py_buffer(np.concatenate([[0], 4 * ends]).astype(np.int64)), pa.py_buffer(ids)]
        )
        yield pa.RecordBatch.from_arrays(
            [pa.array(row["text_ids"], pa.int64()), pa.array(starts + row["first"] + row["before"]), pa.array(ends - starts), data.cast(pa.binary())],
            ["id", "start", "n_tokens", "ids"],
        )


def _read_some(wanted: frozenset[int]):
    def run(batches):
        for row in _rows(batches):
            select, rows = EliasFano.read(row).selector(), []
            for k in (k for k, text in enumerate(row["text_ids"]) if text in wanted):
                start, end = select(k - 1) if k else 0, select(k)
                ids = np.frombuffer(row["ids"], f"<u{row['width']}", end - start, start * row["width"]).astype("<u4")
                rows.append({"id": row["text_ids"][k], "start": start + row["first"] + row["before"], "n_tokens": end - start, "ids": ids.tobytes()})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())]))

    return run


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    """The file's blocks, each with the number of ids in the parts before its own."""
    blocks = spark.read.schema(_SCHEMA).parquet(path)
    # One row per part of the file, however many texts it holds.
    totals, before = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect(), 0
    offsets = []
    for row in totals:
        offsets.append((row["part"], before))
        before += row["n"]
    parts = spark.createDataFrame(offsets, "part int, before long")
    # Broadcast, the ids themselves aren't shuffled.
    return blocks.join(F.broadcast(parts) if len(offsets) <= BROADCAST_PARTS else parts, "part")


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """One row per text: ``id``, ``start`` (ids before it in the file), ``n_tokens``, ``ids`` (little-endian, 4 bytes each)."""
    return _blocks(spark, path).mapInArrow(_read, _TEXTS)


def read_texts(spark: SparkSession, path: str, ids: Iterable[int]) -> DataFrame:
    """The rows of ``read_token_file`` for a few chosen texts, without decoding the others' boundaries."""
    return _blocks(spark, path).mapInArrow(_read_some(frozenset(ids)), _TEXTS)

