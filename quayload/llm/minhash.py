"""Near-duplicate texts by circulant MinHash.

A text's set holds its distinct shingles of ``words`` consecutive words, A-Z
lower-cased (the whole sequence when it has fewer words).  One permutation
scatters the set; a second one, shifted round by 1, 2, 3, ... places, gives
every coordinate of the signature.  Texts that agree on a whole band of
coordinates become candidates, and every link is confirmed on the full sets.

Texts with equal sets are one class from the start, so large groups of copies
cost one row each.  The others are compared with one leader at a time; as links are
found, buckets whose texts are all in one component drop out.  When leaders
find little more, texts that still share a bucket but no component are all
compared with one another, so no bucket is capped and no link between
components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayload.llm.components import components
from quayload.llm.text import mix, words
from quayload.llm.work import saved

BANDS, ROWS = 32, 5
BLOCK = 256
_NEXT = np.uint64(0xD6E8FEB86659FD93)


def _permute(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit integers."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)
    return x


def signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """The smallest value of each of ``size`` circular shifts over a non-empty set of 64-bit hashes."""
    low = np.full(size, 0xFFFFFFFF, np.uint32)
    scattered = (shingles >> np.uint64(32)).astype(np.uint32)
    shifts = np.arange(size, dtype=np.uint32)[:, None]
    for at in range(0, len(scattered), 512):
        np.minimum(low, _permute(scattered[None, at : at + 512] + shifts).min(axis=1), out=low)
    return low


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes."""
    for group in words(column, lower=True):
        h = group.hashes
        joined = h[: max(len(h) - size + 1, 0)].copy()
        for i in range(1, size):
            joined = mix(joined * _NEXT + h[i : i + len(joined)])
        for a, b in zip(group.first[:-1], group.first[1:]):
            if b - a >= size:
                yield np.unique(joined[a : b - size + 1])
            elif b > a:
                whole = h[a]
                for x in h[a + 1 : b]:
                    whole = mix(whole[None] * _NEXT + x)[0]
                # Not to be taken for a shingle of full length, the count goes in.
                yield mix(np.array([whole], np.uint64) + np.uint64(b - a))
            else:
                yield h[:0]


def _sketches(size: int):
    weights = np.arange(1, 2 * ROWS, 2, dtype=np.uint64) * _NEXT

    def run(batches):
        for batch in batches:
            counts, keys, bands = [], [], []
            for found in shingle_sets(batch.column("text"), size):
                counts.append(len(found))
                keys.append(xxhash.xxh3_128_digest(found.tobytes()))
                if len(found):
                    low = signature(found, BANDS * ROWS).reshape(BANDS, ROWS).astype(np.uint64)
                    bands.append(mix((low * weights).sum(axis=1) + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
                else:
                    bands.append(np.zeros(0, np.int64))
            ends = np.cumsum([0, *map(len, bands)]).astype(np.int32)
            flat = np.concatenate(bands) if bands else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                ["id", "n_shingles", "same", "bands"],
            )

    return run


def _confirm(size: int, percent: int):
    """Compare each leader's set with those of the members that follow it in the partition."""

    def run(batches):
        leader, own = None, None
        for batch in batches:
            a, b = [], []
            ids, leaders = batch.column("id").to_pylist(), batch.column("leader").to_pylist()
            for at, to, found in zip(leaders, ids, shingle_sets(batch.column("text"), size)):
                if at == to:
                    leader, own = at, found
                    continue
                assert at == leader, "a member came before its leader"
                both = len(np.intersect1d(own, found, assume_unique=True))
                if 100 * both >= percent * (len(own) + len(found) - both):
                    a.append(at)
                    b.append(to)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def _links(texts: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those pairs ``(a, b)`` whose sets are similar enough.

    A leader's members are dealt over several groups, each with a copy of the
    leader's text, so that no task has to hold or read a popular leader's all.
    """
    spread = F.pmod(F.xxhash64("b"), F.lit(64))
    dealt = pairs.select(F.col("a").alias("leader"), F.col("b").alias("id"), spread.alias("part"))
    roles = dealt.unionByName(dealt.select("leader", F.col("leader").alias("id"), "part").distinct())
    return (
        roles.join(texts, "id")
        .repartition("leader", "part")
        .sortWithinPartitions("leader", "part", F.col("id") != F.col("leader"))
        .select("leader", "id", "text")
        .mapInArrow(_confirm(size, percent), "a long, b long")
    )


def _labels(placed: DataFrame, side: str) -> DataFrame:
    return placed.select(F.col("id").alias(side), F.col("component").alias(f"component_{side}")).distinct()


def _with_leaders(placed: DataFrame, turn: int) -> DataFrame:
    """Pair each text with one leader of another component from a bucket they share.

    Leaders are the first texts of their buckets in an order that changes with
    every turn, and each text takes the first of those it can have, so that
    neighbours mostly share one.
    """
    rank = F.struct(F.xxhash64("id", F.lit(turn)).alias("rank"), "id", "component")
    leaders = placed.groupBy("bucket").agg(F.min(rank).alias("leader"))
    best = placed.join(leaders, "bucket").where("component != leader.component").groupBy("id").agg(F.min("leader").alias("leader"))
    return best.select(F.col("leader.id").alias("a"), F.col("id").alias("b"))


def _compare(size: int, percent: int):
    """Links between the components of each pair of blocks.

    Texts of side 0 are one block, compared with those of its other components;
    texts of side 1 are compared with those of side 2, whose components differ.
    The links of a pair join what belongs together, so there are fewer than texts.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("pair", "ascending"), ("side", "ascending"), ("component", "ascending")])
        pair, side, ids, component = (table.column(c).to_numpy() for c in ("pair", "side", "id", "component"))
        found = list(shingle_sets(table.column("text"), size))
        sizes = np.array([len(f) for f in found])
        edges, a, b = [*np.flatnonzero(np.append(True, pair[1:] != pair[:-1])).tolist(), len(ids)], [], []
        for first, last in zip(edges[:-1], edges[1:]):
            middle = first + int(np.searchsorted(side[first:last], 2))
            if side[first] == 0:
                turns = [(k, first, first + int(np.searchsorted(component[first:last], component[k]))) for k in range(first, last)]
            elif middle - first <= last - middle:
                turns = [(k, middle, last) for k in range(first, middle)]
            else:
                turns = [(k, first, middle) for k in range(middle, last)]
            codes, at = np.unique(np.concatenate(found[first:last]), return_inverse=True)
            starts, own = np.cumsum([0, *sizes[first:last]]), np.zeros(len(codes), np.int32)
            joined = component[first:last].copy()
            for k, low, high in turns:
                if low == high:
                    continue
                mine = at[starts[k - first] : starts[k - first + 1]]
                begin, end = starts[low - first], starts[high - first]
                own[mine] = 1
                both = np.add.reduceat(own[at[begin:end]], starts[low - first : high - first] - begin)
                own[mine] = 0
                linked = 100 * both >= percent * (sizes[low:high] + sizes[k] - both)
                # One link to each component that no earlier link has joined is enough.
                others, one = np.unique(joined[low - first : high - first][linked], return_index=True)
                new = others != joined[k - first]
                b += ids[low:high][linked][one[new]].tolist()
                a += [int(ids[k])] * int(new.sum())
                joined[np.isin(joined, others[new])] = joined[k - first]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _in_blocks(members: DataFrame) -> DataFrame:
    """Each group's texts ``(pair, side, id, component)``, once for every pair of blocks they are compared in.

    A large component has blocks of its own, which are never compared with one
    another; small components share blocks, each of them whole in one.
    """
    sizes = members.groupBy("leader", "component").agg(F.count("*").alias("n")).withColumn("large", F.col("n") > BLOCK // 2)
    sizes = sizes.withColumn("home", F.when(F.col("large"), F.col("component")).otherwise(0))
    blocks = sizes.groupBy("leader", "large", "home").agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"))
    placed = (
        members.join(sizes.join(blocks, ["leader", "large", "home"]).drop("n"), ["leader", "component"])
        .withColumn("part", F.pmod(F.xxhash64(F.when(F.col("large"), F.col("id")).otherwise(F.col("component"))), "blocks").cast("int"))
        .select("leader", F.struct("large", "home", "part").alias("block"), "id", "component")
    )
    each = blocks.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select("leader", F.struct("large", "home", "part").alias("i"))
    apart = (F.col("i") < F.col("j")) & ~(F.col("i.large") & F.col("j.large") & (F.col("i.home") == F.col("j.home")))
    pairs = each.join(each.select("leader", F.col("i").alias("j")), "leader").where(apart | (F.col("i") == F.col("j")) & ~F.col("i.large"))
    one, two = (F.struct(F.col(c).alias("block"), F.lit(side).alias("side")) for c, side in (("i", 1), ("j", 2)))
    alone = F.struct(F.col("i").alias("block"), F.lit(0).alias("side"))
    sides = pairs.select("leader", F.xxhash64("leader", "i", "j").alias("pair"), F.explode(F.when(F.col("i") == F.col("j"), F.array(alone)).otherwise(F.array(one, two))).alias("s"))
    return placed.join(sides.select("leader", "pair", "s.block", "s.side"), ["leader", "block"]).select("pair", "side", "id", "component")


def _rest(close: DataFrame, placed: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between components whose texts share a bucket, each pair compared.

    Buckets with the same first text form one group, which holds each text once.
    Large groups are cut into blocks and compared block by block, so neither a
    task nor a table ever holds all pairs of a group.  Texts that are in one
    component already are not compared.
    """
    ends = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("id").alias("leader"))
    members = saved(placed.join(ends.where("low < high").select("bucket", "leader"), "bucket").select("leader", "id", "component").distinct(), "members")
    dealt = saved(_in_blocks(members), "blocks")
    parts = 1 + dealt.count() // (4 * BLOCK)
    return saved(dealt.join(close, "id").groupBy(F.pmod("pair", F.lit(parts))).applyInArrow(_compare(size, percent), "a long, b long"), "links")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row per input row: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Two texts are linked when ``100 * |A and B| >= percent * |A or B|``.
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks
    the row that stays.  Null and blank texts have an empty set and no links.
    Rows with the same id count as one document if their texts are linked.  A
    row without an id is linked with nothing, has no component, and is kept.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = saved(texts.mapInArrow(_sketches(words), "id long, n_shingles long, same binary, bands array<long>"), "sketches")
    full = sets.where("n_shingles > 0 AND id IS NOT NULL")
    classes = full.groupBy("same").agg(F.min("id").alias("rep"), F.count("*").alias("n"))
    buckets = saved(
        full.join(classes.select("same", "rep"), "same").where("id = rep").dropDuplicates(["same"]).select(F.explode("bands").alias("bucket"), F.col("rep").alias("id")),
        "buckets",
    )
    shared = buckets.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("bucket")
    placed = saved(buckets.join(shared, "bucket").withColumn("component", F.col("id")), "shared")
    # Only these texts are compared, several times over.
    close = saved(texts.join(placed.select("id").distinct(), "id").dropDuplicates(["id"]), "close")
    # An id with several texts links their classes; all other copies just follow their class.
    repeated = full.groupBy("id").agg(F.min("same").alias("low"), F.max("same").alias("high")).where("low < high").select("id")
    copies = full.join(repeated, "id").join(classes.select("same", "rep"), "same").where("id != rep").select(F.col("rep").alias("a"), F.col("id").alias("b"))
    links, turn, settled = texts.sparkSession.createDataFrame([], "a long, b long"), 0, False
    while not settled:
        split = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("bucket")
        left = saved(placed.join(split, "bucket"), "split")
        pairs = saved(_with_leaders(left, turn), "pairs")
        found = saved(_links(close, pairs, words, percent), "links")
        n_pairs, n_found = pairs.count(), found.count()
        # When leaders hardly find anything any more, what is left is compared in full.
        settled = 20 * n_found <= n_pairs
        label = components(found.join(_labels(left, "a"), "a").join(_labels(left, "b"), "b").select(F.col("component_a").alias("a"), F.col("component_b").alias("b")))
        # What a turn has joined goes on as one link from each component to the smallest.
        links = links.unionByName(label.where("vertex != component").select(F.col("component").alias("a"), F.col("vertex").alias("b")))
        merged = left.join(label, left["component"] == label["vertex"], "left")
        placed = saved(merged.select("bucket", "id", F.coalesce(label["component"], left["component"]).alias("component")), "placed")
        turn += 1
    links = links.unionByName(_rest(close, placed, words, percent))
    member = components(links.unionByName(copies))
    joined = classes.join(member, classes["rep"] == member["vertex"], "left").select("same", F.coalesce("component", "rep").alias("component"))
    out = sets.join(joined, "same", "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "id")).otherwise(F.col("id"))
    component = F.when(F.col("id").isNotNull(), component)
    return out.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (component.isNull() | (component == F.col("id"))).alias("kept"))
