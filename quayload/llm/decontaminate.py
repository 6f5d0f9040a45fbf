"""Documents that contain benchmark items, found in a latent space.

Documents are cut into short passages that start at words chosen by their
content.  An item has a passage at each of its words, so that one of them starts
where the document's does even if other words were changed.  A passage's vector
is the sum of its words' TF-IDF weights, projected on the leading singular vectors of such passages (a randomised SVD, whitened so that common
words don't outweigh the others).  These few directions say little about rare
words, so a random sketch of the weights is appended.  Passages with a high
cosine to one of an item's are candidates; the longest common subsequence of
item and surrounding words then decides, so changed, added and dropped words
are tolerated.  Items too short for such passages are looked for word for word.

Word frequencies and singular vectors come from all documents and cover hashed
words.  The items go
to the tasks in blocks of about ``ITEM_BYTES``, so what is sent has a fixed size.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayload.llm.anchors import sliding_min
from quayload.llm.text import Words, words

PASSAGE, SPREAD = 8, 8
MIN_WORDS = PASSAGE + SPREAD - 1
# Chance alone repeats items of fewer words.
EXACT_WORDS = 5
ITEM_BYTES = 4 << 20
RANK, SKETCH, BUCKET_BITS = 8, 56, 15
# Length of a word's latent coordinates, next to its sketch.
LATENT_SHARE = 0.3
# Low enough for passages in which every third word was changed.
CLOSE = 0.6
_BUCKETS = 1 << BUCKET_BITS
# Passages compared at a time, so that their cosines stay in a core's own cache.
_BLOCK = 64
# Items are compared in up to so many parts, each with the passages that have enough of its words.
_PARTS, _PART_ITEMS = 32, 8


def passages(group: Words) -> np.ndarray:
    """First words of the group's passages: of any SPREAD consecutive places one with the smallest hash."""
    h = group.hashes
    if len(h) < MIN_WORDS:
        return np.zeros(0, np.int64)
    mask = np.uint64(0xFFFFFFFF)
    places = len(h) - PASSAGE + 1
    low = sliding_min((h[:places] & ~mask) | np.arange(places, dtype=np.uint64), SPREAD)
    text = np.repeat(np.arange(len(group.first) - 1), np.diff(group.first))
    whole = text[: len(low)] == text[MIN_WORDS - 1 : MIN_WORDS - 1 + len(low)]
    return np.unique((low[whole] & mask).astype(np.int64))


def every_passage(group: Words) -> np.ndarray:
    """First words of all passages of the group's texts that are long enough to be looked for."""
    found = [np.arange(a, b - PASSAGE + 1) for a, b in zip(group.first[:-1], group.first[1:]) if b - a >= MIN_WORDS]
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def runs(hashes: np.ndarray) -> np.ndarray:
    """A hash of each EXACT_WORDS consecutive words."""
    out = np.zeros(max(len(hashes) - EXACT_WORDS + 1, 0), np.uint64)
    for i in range(EXACT_WORDS):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(out)]
    return out


def _buckets(group: Words) -> np.ndarray:
    return (group.hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _frequencies(batches):
    """In how many texts each bucket of words occurs."""
    total, n = np.zeros(_BUCKETS, np.int64), 0
    for batch in batches:
        n += batch.num_rows
        for group in words(batch.column("text"), lower=True):
            text = np.repeat(np.arange(len(group.first) - 1), np.diff(group.first))
            found = np.unique(text * _BUCKETS + _buckets(group))
            total += np.bincount(found & (_BUCKETS - 1), minlength=_BUCKETS)
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1)), pa.array(np.append(total[some], n))], ["bucket", "n"])


def project(codes: np.ndarray, starts: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Sums of the basis rows of each passage's words."""
    out = basis[codes[starts]]
    for i in range(1, PASSAGE):
        out += basis[codes[starts + i]]
    return out


def _product(weights: np.ndarray, basis: np.ndarray):
    """A^T A times the basis, for the matrix A of these texts' TF-IDF passages."""
    scaled = (basis * weights[:, None]).astype(np.float32)

    def run(batches):
        total = np.zeros((basis.shape[1], _BUCKETS))
        for batch in batches:
            for group in words(batch.column("text"), lower=True):
                codes, starts = _buckets(group), passages(group)
                rows = project(codes, starts, scaled)
                for i in range(PASSAGE):
                    at = codes[starts + i]
                    for k in range(basis.shape[1]):
                        total[k] += np.bincount(at, rows[:, k], _BUCKETS)
        some = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(some), *map(pa.array, total[:, some] * weights[some])], ["bucket", *(f"k{k}" for k in range(len(total)))])

    return run


def latent_basis(texts: DataFrame, rank: int = RANK) -> np.ndarray:
    """One row per bucket of words: its weight in each latent and each sketched coordinate."""
    counts = texts.mapInArrow(_frequencies, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    seen = dict(zip(counts.column("bucket").to_pylist(), counts.column("n").to_pylist()))
    n = seen.pop(-1, 0)
    weights = np.full(_BUCKETS, math.log(1 + n))
    for bucket, count in seen.items():
        weights[bucket] = math.log((1 + n) / (1 + count)) + 1e-3
    basis = np.linalg.qr(np.random.default_rng(5).normal(size=(_BUCKETS, rank)))[0]
    values = np.ones(rank)
    for _ in range(2):
        # Summed by bucket in Spark, so that the driver gets one row a bucket however many tasks there are.
        names = [f"k{k}" for k in range(rank)]
        parts = texts.mapInArrow(_product(weights, basis), ", ".join(["bucket long", *(f"{k} double" for k in names)]))
        sums = parts.groupBy("bucket").agg(*[F.sum(k).alias(k) for k in names]).toArrow()
        total = np.zeros((rank, _BUCKETS))
        total[:, sums.column("bucket").to_numpy()] = [sums.column(k).to_numpy() for k in names]
        if not total.any():
            break
        basis, values, _ = np.linalg.svd(total.T, full_matrices=False)
    # Singular values of A^T A are the squares of A's.
    scale = np.sqrt(np.maximum(values, values.max() * 1e-9))
    latent = basis * weights[:, None] / scale
    sketch = np.random.default_rng(3).choice([-1.0, 1.0], (_BUCKETS, SKETCH)) * (weights**2)[:, None] / math.sqrt(SKETCH)
    # Word by word, or else the few words that shape a singular vector would make all their passages alike.
    latent *= LATENT_SHARE * (weights**2)[:, None] / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-30)
    return np.hstack([latent, sketch]).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-30)


def places(words: np.ndarray) -> dict[int, int]:
    """The places at which each word stands, a bit for each."""
    found: dict[int, int] = {}
    for i, x in enumerate(words.tolist()):
        found[x] = found.get(x, 0) | 1 << i
    return found


def common_words(own: dict[int, int], size: int, near: list[int]) -> int:
    """Length of the longest common subsequence of ``near`` and ``size`` words with these places."""
    full = (1 << size) - 1
    state = full
    for x in near:
        if x in own:
            both = state & own[x]
            state = ((state + both) | (state - both)) & full
    return size - state.bit_count()


class _Benchmark:
    """The items' words, the vectors of their passages, and the short items by the hash of their first words."""

    def __init__(self, items: pa.Table, basis: np.ndarray) -> None:
        self.ids = items.column("id").to_pylist()
        self.words, self.answers, rows, self.item, self.offset = [], [], [], [], []
        self.places: list[dict[int, int]] = []
        self.short: dict[int, list[int]] = {}
        self.weight, used = (basis.astype(np.float64) ** 2).sum(axis=1), np.zeros(_BUCKETS, bool)
        for group in words(items.column("text"), lower=True):
            for a, b in zip(group.first[:-1], group.first[1:]):
                if EXACT_WORDS <= b - a < MIN_WORDS:
                    self.short.setdefault(int(runs(group.hashes[a : a + EXACT_WORDS])[0]), []).append(len(self.words))
                self.words.append(group.hashes[a:b])
                self.places.append(places(group.hashes[a:b]))
                # The answer is what follows the last sentence end before the final word.
                ends = [i + 1 for i in range(a, b - 1) if group.data[group.ends[i] - 1] in b".?!:"]
                self.answers.append(group.hashes[ends[-1] if ends else a : b])
            codes, starts = _buckets(group), every_passage(group)
            used[codes] = True
            rows.append(project(codes, starts, basis))
            text = np.searchsorted(group.first, starts, "right") - 1
            self.item += (text + group.row).tolist()
            self.offset += (starts - group.first[text]).tolist()
        self.short_starts = np.array(list(self.short), np.uint64)
        self.used_weight = self.weight * used
        vectors = _unit(np.concatenate(rows)) if rows else np.zeros((0, basis.shape[1]), np.float32)
        # Per part: its words' weights, its first passage and its passages' vectors.
        self.parts: list[tuple[np.ndarray, int, np.ndarray]] = []
        step = max(_PART_ITEMS, -(-len(self.words) // _PARTS))
        for low in range(0, len(self.words), step):
            a, b = np.searchsorted(self.item, [low, low + step])
            if a < b:
                own = np.zeros(_BUCKETS, bool)
                for item in self.words[low : low + step]:
                    own[(item >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)] = True
                self.parts.append(((self.weight * own).astype(np.float32), int(a), vectors[a:b].T.copy()))

    def verbatim(self, group: Words):
        """The group's texts that hold a short item word for word: text and item."""
        if not self.short:
            return
        starts = runs(group.hashes)
        for at in np.flatnonzero(np.isin(starts, self.short_starts)).tolist():
            text = int(np.searchsorted(group.first, at, "right")) - 1
            for item in self.short[int(starts[at])]:
                own = self.words[item]
                if at + len(own) <= group.first[text + 1] and np.array_equal(group.hashes[at : at + len(own)], own):
                    yield text, item

    def close(self, codes: np.ndarray, starts: np.ndarray, basis: np.ndarray):
        """Pairs of a passage's start and the number of an item's passage with a cosine of CLOSE or more.

        Such a cosine needs its square as a share of the passage's squared weights on
        the item's words, so only passages with that much on a part's words are compared
        with it.  The bound is lower, as a word that comes twice counts four times there.
        """
        least = CLOSE**2 / (2 - CLOSE**2)
        total, used = (np.cumsum(np.append(0.0, w[codes])) for w in (self.weight, self.used_weight))
        total = total[starts + PASSAGE] - total[starts]
        some = used[starts + PASSAGE] - used[starts] >= least * total
        starts, bound = starts[some], (least * (1 - 1e-5) * total[some]).astype(np.float32)
        held = [codes[starts + i] for i in range(PASSAGE)]
        for weight, first, vectors in self.parts:
            reached = starts[sum(weight[h] for h in held) >= bound]
            for at in range(0, len(reached), _BLOCK):
                block = reached[at : at + _BLOCK]
                cosines = _unit(project(codes, block, basis)) @ vectors
                if cosines.max() >= CLOSE:
                    for i, j in np.argwhere(cosines >= CLOSE).tolist():
                        yield int(block[i]), first + j

    def share(self, item: int, near: np.ndarray, least: float, least_with_answer: float) -> float:
        """The part of the item's words found in order, or 0 if that is too little for a leak."""
        own, size, words = self.places[item], len(self.words[item]), near.tolist()
        # No more words can be there in order than are there at all.
        if sum(own[x].bit_count() for x in own.keys() & words) < min(least, least_with_answer) * size:
            return 0.0
        share = common_words(own, size, words) / size
        if share >= least:
            return share
        answer = self.answers[item]
        return share if share >= least_with_answer and common_words(places(answer), len(answer), words) == len(answer) else 0.0


def _find(items: pa.Table, basis: np.ndarray, least: float, least_with_answer: float):
    def run(batches):
        known = _Benchmark(items, basis)
        for batch in batches:
            found: dict[tuple[int, int], float] = {}
            for group in words(batch.column("text"), lower=True):
                found |= {(text + group.row, item): 1.0 for text, item in known.verbatim(group)}
                tried = set()
                for at, passage in known.close(_buckets(group), passages(group), basis):
                    item, start = known.item[passage], at - known.offset[passage]
                    text = int(np.searchsorted(group.first, at, "right")) - 1
                    if (item, text, start) in tried:
                        continue
                    tried.add((item, text, start))
                    size = len(known.words[item])
                    a, b = max(start - size // 4, int(group.first[text])), min(start + size + size // 4, int(group.first[text + 1]))
                    share = known.share(item, group.hashes[a:b], least, least_with_answer)
                    key = text + group.row, item
                    if share > found.get(key, 0.0):
                        found[key] = share
            rows = pa.array([text for text, _ in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(rows), pa.array([known.ids[i] for _, i in found], pa.int64()), pa.array(list(found.values()), pa.float64())], ["id", "item", "share"]
            )

    return run


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    least: float = 0.8,
    least_with_answer: float = 0.6,
    item_bytes: int = ITEM_BYTES,
) -> DataFrame:
    """``(doc_id, item_id, share)`` for every document that contains a benchmark item.

    ``share`` is the part of the item's words that the document has in the same
    order and in one place.  It must reach ``least``, or ``least_with_answer``
    if the item's last sentence is there in full.  Items of fewer than
    ``MIN_WORDS`` words must be there word for word, and those of fewer than
    ``EXACT_WORDS`` are ignored, as chance alone repeats them.  Null texts
    count as empty, and rows without an id are compared like any other.
    Repeated rows give repeated results.  Documents are read once for each
    block of items.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col("text")).where("text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = 1 + size // item_bytes
    basis = latent_basis(texts.select("text"))
    found = []
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).toArrow()
        found.append(texts.mapInArrow(_find(block, basis, least, least_with_answer), "id long, item long, share double"))
    return reduce(DataFrame.union, found).toDF(id_col, item_col, "share")
