"""Scores texts with a smoothed n-gram model, read by a weighted backoff automaton.

The counts of all n-grams never meet in one place.  Texts are dealt into blocks.
Each block sends its distinct n-grams with its own counts to shards by hash,
and gets back what all training texts together count for them.  From these a
block builds the part of the model's automaton that its texts can reach:

* a state is a context that occurs in training, the empty one included;
* an arc reads a word that follows the state's context in training;
* a failure arc leads to the state of the next shorter context and weighs what
  smoothing leaves to it.

One pass over a text, left to right, then carries the state along and adds up
the weights.  The probability of word w after context h is (c(hw) + m p) / (c(h)
+ m), where p is w's probability after the shorter context and m a prior weight
for the context's length.  Without context a word has c / (N + n + 1), where n words
occur once in training; all words that training lacks count as one unknown word
and share the remaining (n + 1) / (N + n + 1), the Good-Turing estimate.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayload.llm.text import mix, word_hashes
from quayload.llm.work import saved

# Prior weights m of contexts of one word, two words, and so on; their number sets the model's order.
PRIORS = (200.0, 5.0)
# Words of a block and n-grams of a shard, which bound the memory of a task.
BLOCK_WORDS, SHARD_GRAMS = 500_000, 2_000_000
_FLOOR = 0.1
_END = np.uint64(0)
# Words are told apart by 56 bits.  Longer n-grams take so many bits more than count the corpus's words that
# one in 2^18 at most shares its key; shorter keys mean less to shuffle.
_WORD_MASK = np.uint64(2**64 - 2**8)
_SPARE_BITS = 18


def _planes(values: np.ndarray) -> bytes:
    """Numbers byte by byte, all lowest bytes first, compressed."""
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes(), 1)


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1).T).view(kind).ravel()


def _sorted_planes(keys: np.ndarray) -> bytes:
    """Rising keys by their differences."""
    return _planes(np.diff(keys, prepend=np.uint64(0)))


def _sorted_from_planes(data: bytes) -> np.ndarray:
    return np.cumsum(_from_planes(data, np.uint64), dtype=np.uint64)


def _blocks(docs: DataFrame, id_col: str, training: Column) -> DataFrame:
    """Blocks of texts as numbered words: each text's words, then its end."""
    kind = docs.schema[id_col].dataType

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            hashes, counts = word_hashes(b.column(1), lower=True)
            first = np.concatenate([[0], np.cumsum(counts)])
            at = 0
            while at < b.num_rows:
                to = max(at + 1, int(np.searchsorted(first, first[at] + BLOCK_WORDS, "right")) - 1)
                # A word's hash is 0 as rarely as two words share one.
                tokens = np.insert(hashes[first[at] : first[to]] & _WORD_MASK, first[at + 1 : to + 1] - first[at], _END)
                known, numbers = np.unique(tokens, return_inverse=True)
                row = [[b.column(0).slice(at, to - at)], [b.column(2).slice(at, to - at)], counts[at:to] + 1]
                lists = [pa.ListArray.from_arrays([0, to - at], pa.concat_arrays(c) if isinstance(c, list) else pa.array(c)) for c in row]
                blobs = [pa.array([v], pa.binary()) for v in (_sorted_planes(known), _planes(numbers.astype(np.uint32)))]
                yield pa.RecordBatch.from_arrays(lists + blobs, ["ids", "training", "sizes", "words", "numbers"])
                at = to

    rows = docs.select(F.col(id_col).alias("id"), "text", F.coalesce(training, F.lit(False)).alias("training"))
    schema = f"ids array<{kind.simpleString()}>, training array<boolean>, sizes array<bigint>, words binary, numbers binary"
    return rows.mapInArrow(build, schema).withColumn("block", F.monotonically_increasing_id())


class _Grams:
    """A block's n-grams of every order: which one ends at each word, and the distinct ones in rising order."""

    def __init__(self, words: bytes, numbers: bytes, sizes: np.ndarray, order: int, bits: int):
        mask = np.uint64(2**64 - 2 ** max(64 - bits, 0))
        self.words = _sorted_from_planes(words)
        self.numbers = _from_planes(numbers, np.uint32).astype(np.int64)
        self.sizes = sizes
        n = len(self.numbers)
        place = np.arange(n) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        hashes = self.words[self.numbers]
        self.keys, self.ids, self.shown = [self.words], [self.numbers], [None]
        key = hashes
        for size in range(2, order + 1):
            longer = np.zeros(n, np.uint64)
            longer[1:] = mix(key[:-1] * np.uint64(0xD6E8FEB86659FD93) + hashes[1:] + np.uint64(size))
            key = longer & mask
            whole = np.flatnonzero(place >= size - 1)
            keys, shown, ids = np.unique(key[whole], return_index=True, return_inverse=True)
            every = np.full(n, -1)
            every[whole] = ids
            self.keys.append(keys)
            self.ids.append(every)
            self.shown.append(whole[shown])


def _block_grams(b: pa.RecordBatch, i: int, order: int, bits: int) -> _Grams:
    value = {c: b.column(b.schema.get_field_index(c)) for c in ("words", "numbers", "sizes")}
    return _Grams(value["words"][i].as_py(), value["numbers"][i].as_py(), value["sizes"][i].values.to_numpy(), order, bits)


def _total_counts(blocks: DataFrame, order: int, bits: int, shards: int) -> DataFrame:
    """What all training texts count for every block's distinct n-grams.

    One row per block, order and shard: the counts in the order of the block's
    keys, and, once per shard, its training n-grams, the distinct ones and those that occur once.
    """

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                grams = _block_grams(b, i, order, bits)
                trained = np.repeat(b.column(b.schema.get_field_index("training"))[i].values.to_numpy(zero_copy_only=False), grams.sizes)
                block = b.column(b.schema.get_field_index("block"))[i].as_py()
                for size, (keys, ids) in enumerate(zip(grams.keys, grams.ids), 1):
                    counts = np.bincount(ids[trained & (ids >= 0)], minlength=len(keys)).astype(np.uint32)
                    shard = ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
                    starts = np.flatnonzero(np.diff(shard, prepend=-1))
                    parts = list(zip(starts, [*starts[1:], len(keys)]))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([block] * len(parts), pa.int64()),
                            pa.array([size] * len(parts), pa.int32()),
                            pa.array(shard[starts], pa.int64()),
                            pa.array([_sorted_planes(keys[s:e]) for s, e in parts], pa.binary()),
                            pa.array([_planes(counts[s:e]) for s, e in parts], pa.binary()),
                        ],
                        ["block", "size", "shard", "keys", "counts"],
                    )

    def total(asked: pa.Table) -> pa.Table:
        keys = [_sorted_from_planes(k.as_py()) for k in asked["keys"]]
        counts = np.concatenate([_from_planes(c.as_py(), np.uint32) for c in asked["counts"]])
        distinct, ids = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(ids, counts, len(distinct)).astype(np.int64)
        found, ends = totals[ids], np.cumsum([len(k) for k in keys])
        blobs = [_planes(found[e - len(k) : e]) for k, e in zip(keys, ends)]
        once = np.zeros(len(keys), np.int64)
        figures = []
        for figure in (totals.sum(), np.count_nonzero(totals), np.count_nonzero(totals == 1)):
            once[0] = figure
            figures.append(pa.array(once.copy()))
        return pa.table([asked["block"], asked["size"], asked["shard"], pa.array(blobs, pa.binary()), *figures], ["block", "size", "shard", "counts", "grams", "distinct", "single"])

    requests = blocks.mapInArrow(ask, "block bigint, size int, shard bigint, keys binary, counts binary")
    return requests.groupBy("size", "shard").applyInArrow(total, "block bigint, size int, shard bigint, counts binary, grams bigint, distinct bigint, single bigint")


class Automaton:
    """The model's states and arcs for a block's words, as :mod:`quayload.llm.language_model` describes."""

    def __init__(self, grams: _Grams, counts: list[np.ndarray], tokens: int, single: int, priors: tuple[float, ...]):
        vocabulary = len(grams.words)
        self.vocabulary = vocabulary
        chance = np.where(counts[0] > 0, counts[0], single + 1) / (tokens + single + 1)
        # State 0 has no context; the n-grams of each order follow, all but the longest.
        offsets = np.cumsum([1, *[len(c) for c in counts]])
        # Ends and words that training doesn't have lead back to the first state.
        context = (counts[0] > 0) & (grams.words != _END)
        arcs, weights, targets = [np.arange(vocabulary)], [np.log10(chance)], [np.where(context, 1 + np.arange(vocabulary), 0)]
        fails = [np.zeros(1 + vocabulary, np.int64)]
        backs = [np.zeros(1), self._left(counts[0], priors[0])] if priors else [np.zeros(1 + vocabulary)]
        for size, prior in enumerate(priors, 2):
            shown, seen = grams.shown[size - 1], counts[size - 1] > 0
            before, same = grams.ids[size - 2][shown - 1], grams.ids[size - 2][shown]
            # A shorter n-gram's count is also how often it's followed by something.
            chance = (counts[size - 1] + prior * chance[same]) / (counts[size - 2][before] + prior)
            word = grams.numbers[shown]
            shorter = np.where(grams.words[word] == _END, 0, offsets[size - 2] + same)
            last = size == len(priors) + 1
            onward = shorter if last else np.where(grams.words[word] == _END, 0, offsets[size - 1] + np.arange(len(seen)))
            arcs.append(((offsets[size - 2] + before) * vocabulary + word)[seen])
            weights.append(np.log10(chance[seen]))
            targets.append(onward[seen])
            if not last:
                fails.append(shorter)
                backs.append(self._left(counts[size - 1], priors[size - 1]))
        # Plain arrays take a tenth of the memory of lists of numbers.
        self.weights, self.targets = array("d", np.concatenate(weights).tobytes()), array("q", np.concatenate(targets).tobytes())
        self.arcs = dict(zip(np.concatenate(arcs).tolist(), range(len(self.weights))))
        self.fails, self.backs = array("q", np.concatenate(fails).tobytes()), array("d", np.concatenate(backs).tobytes())

    @staticmethod
    def _left(counts: np.ndarray, prior: float) -> np.ndarray:
        return np.log10(prior / (counts + prior))

    def score(self, words: list[int]) -> float:
        """The log10 probability of a text's words and its end."""
        state, total = 0, 0.0
        arc, fails, backs, vocabulary = self.arcs.get, self.fails, self.backs, self.vocabulary
        weights, targets = self.weights, self.targets
        for word in words:
            found = arc(state * vocabulary + word)
            while found is None:
                total += backs[state]
                state = fails[state]
                found = arc(state * vocabulary + word)
            total += weights[found]
            state = targets[found]
        return total


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", priors: tuple[float, ...] = PRIORS) -> DataFrame:
    """Every text's log10 probability under a model of the texts that ``training`` chooses.

    Words are runs of characters other than blanks, A-Z in lower case; each
    text's end counts as one more token.  Null texts count as empty, repeated rows
    count as often as they occur, and a null ``training`` as false.

    Columns: the id, ``training``, ``n_tokens``, ``n_known`` (tokens that training
    has), ``train_tokens``, ``base_score`` (words without context) and ``score``.
    A task holds a block of about ``BLOCK_WORDS`` words, or one longer text.
    """
    order = len(priors) + 1
    kind = docs.schema[id_col].dataType.simpleString()
    blocks = saved(_blocks(docs, id_col, training), "blocks")
    size = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    bits = int(size).bit_length() + _SPARE_BITS
    totals = saved(_total_counts(blocks, order, bits, 1 + size // SHARD_GRAMS), "counts")
    trained = totals.where("size = 1").agg(F.sum("grams"), F.sum("distinct"), F.sum("single")).first()
    tokens, words, single = (v or 0 for v in trained)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                grams = _block_grams(b, i, order, bits)
                answers = b.column(b.schema.get_field_index("answers"))[i].values
                places = list(zip(answers.field("size").to_pylist(), answers.field("shard").to_pylist(), range(len(answers))))
                blobs = answers.field("counts")
                counts = []
                for s in range(1, order + 1):
                    parts = [_from_planes(blobs[k].as_py(), np.int64) for found, _, k in sorted(places) if found == s]
                    counts.append(np.concatenate(parts) if parts else np.zeros(0, np.int64))
                model = Automaton(grams, counts, tokens, single, priors)
                plain = np.log10((counts[0] + _FLOOR) / (tokens + _FLOOR * (words + 1)))
                starts = np.cumsum(grams.sizes) - grams.sizes
                known = np.add.reduceat((counts[0] > 0)[grams.numbers].astype(np.int64), starts)
                base = np.add.reduceat(plain[grams.numbers], starts)
                scores = [model.score(grams.numbers[s : s + n].tolist()) for s, n in zip(starts, grams.sizes)]
                ids, flags = (b.column(b.schema.get_field_index(c))[i].values for c in ("ids", "training"))
                yield pa.RecordBatch.from_arrays(
                    [ids, flags, pa.array(grams.sizes, pa.int64()), pa.array(known), pa.array(np.full(len(ids), tokens, np.int64)), pa.array(base), pa.array(scores, pa.float64())],
                    ["id", "training", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    answers = totals.groupBy("block").agg(F.collect_list(F.struct("size", "shard", "counts")).alias("answers"))
    rows = blocks.join(answers, "block").mapInArrow(score, f"id {kind}, training boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
    return rows.withColumnRenamed("id", id_col)
