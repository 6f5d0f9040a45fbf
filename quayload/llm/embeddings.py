"""Near-duplicate vectors by a forest of random projection trees.

Each tree splits the vectors by random directions at the median, again and
again.  Vectors close to a split go to both sides, so two similar vectors are
parted only if they lie unusually far apart along the direction; with many
trees they meet in some leaf.  Vectors are compared within leaves, exactly and
in double precision.

The trees are grown on a bounded sample (``SAMPLE_ROWS``), every vector is
then sent down all of them.  Leaves with more than ``BLOCK`` vectors, such as
large groups of near copies that no split can part, are compared block by
block, so no task holds more than two blocks and no vector is left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayload.llm.components import components
from quayload.llm.work import saved

TREES, LEAF, BLOCK, SAMPLE_ROWS = 8, 512, 1024, 50_000


def unit_rows(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of length 1 in double precision; short ones count as ended by zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.zeros((len(column), width))
    rows[np.repeat(np.arange(len(column)), lengths), np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = flat
    # The largest component first, so that squares neither overflow nor vanish.
    rows /= np.abs(rows).max(axis=1, initial=0, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def grow(sample: np.ndarray, depth: int, spill: float, rng: np.random.Generator) -> tuple | None:
    """A tree as nested ``(direction, threshold, left, right)``; None is a leaf."""
    if not depth or len(sample) < 16:
        return None
    direction = rng.normal(size=sample.shape[1])
    direction /= np.linalg.norm(direction)
    along = sample @ direction
    at = float(np.median(along))
    left, right = sample[along <= at + spill], sample[along > at - spill]
    if max(len(left), len(right)) > 0.95 * len(sample):
        return None
    return direction, at, grow(left, depth - 1, spill, rng), grow(right, depth - 1, spill, rng)


def leaves(forest: list, rows: np.ndarray, spill: float) -> tuple[np.ndarray, np.ndarray]:
    """Parallel arrays of row numbers and the leaves they reach, spilled copies included."""
    found_rows, found_leaves, number = [], [], 0
    for tree in forest:
        todo = [(tree, np.arange(len(rows)))]
        while todo:
            node, members = todo.pop()
            if node is None:
                found_rows.append(members)
                found_leaves.append(np.full(len(members), number))
                number += 1
                continue
            direction, at, left, right = node
            along = rows[members] @ direction
            todo += [(left, members[along <= at + spill]), (right, members[along > at - spill])]
    return np.concatenate(found_rows), np.concatenate(found_leaves)


def _assign(forest: list, width: int, spill: float):
    def run(batches):
        for batch in batches:
            rows, found = leaves(forest, unit_rows(batch.column("vector"), width), spill)
            order = np.lexsort((found, rows))
            ends = np.searchsorted(rows[order], np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(found[order].astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n"), batch.column("vector"), lists], ["id", "n", "vector", "leaves"])

    return run


def _compare(width: int, least: float):
    def run(table: pa.Table) -> pa.Table:
        leaf, i, j = (table.column(c)[0].as_py() for c in ("leaf", "i", "j"))
        ids, n, block = (table.column(c).to_numpy() for c in ("id", "n", "block"))
        rows = unit_rows(table.column("vector"), width)
        linked = rows @ rows.T >= least
        np.fill_diagonal(linked, False)
        if i != j:
            linked &= block[:, None] != block[None, :]
        # A pair counts in the first leaf that holds both.
        lists = table.column("leaves").combine_chunks()
        flat, owner = lists.flatten().to_numpy(), np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
        earlier = flat < leaf
        codes, at = np.unique(flat[earlier], return_inverse=True)
        member = np.zeros((len(ids), len(codes)), np.float32)
        member[owner[earlier], at] = 1
        counts = (linked & (member @ member.T == 0)) @ n
        low = ids
        while True:
            lower = np.minimum(low, np.where(linked, low[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (lower == low).all():
                break
            low = lower
        some = linked.any(axis=1)
        return pa.table({"id": ids[some], "n": counts[some], "low": low[some]})

    return run


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.95) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked when their cosine is at least ``least``.  A vector
    that is null, empty, all zeros, or holds a null, NaN or infinite component
    is linked with nothing.  Rows with one id count as one vertex of the links
    graph, which has the links of all of them.  A row without an id is linked
    with nothing, has no component, and is kept.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    valid = rows.where(F.col("id").isNotNull() & F.coalesce(finite, F.lit(False)))
    classes = saved(valid.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("n")), "vectors")
    count, width = classes.agg(F.count("*"), F.max(F.size("vector"))).first()
    if count:
        sample = classes.select("vector").sample(min(1.0, 0.9 * SAMPLE_ROWS / count), seed=7).limit(SAMPLE_ROWS).toArrow()
        sample = unit_rows(sample.column("vector"), width)
        # Half the usual distance, along one direction, of two vectors that are just similar enough.
        spill = 0.5 * float(np.sqrt(2 * (1 - least) / width))
        depth = max(0, int(np.ceil(np.log2(count / LEAF))))
        forest = [grow(sample, depth, spill, np.random.default_rng(seed)) for seed in range(TREES)]
        placed = saved(classes.select("id", "n", "vector").mapInArrow(_assign(forest, width, spill), "id long, n long, vector array<double>, leaves array<int>"), "leaves")
        # One row per leaf, and the sample bounds their number.
        blocks = placed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
        blocks = spark.createDataFrame(blocks.toArrow())
        entries = (
            placed.select("*", F.explode("leaves").alias("leaf"))
            .join(F.broadcast(blocks), "leaf")
            .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
        )
        found = saved(entries.groupBy("leaf", "i", "j").applyInArrow(_compare(width, least), "id long, n long, low long"), "links")
    else:
        found = spark.createDataFrame([], "id long, n long, low long")
    links = found.groupBy("id").agg(F.sum("n").alias("others"))
    copies = valid.join(classes.withColumnRenamed("id", "rep"), "vector").select("id", "rep", "n")
    member = components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    by_id = (
        copies.join(links.withColumnRenamed("id", "rep"), "rep", "left")
        .join(member.withColumnRenamed("vertex", "rep"), "rep", "left")
        .groupBy("id")
        .agg(F.sum(F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.min(F.coalesce("component", "rep")).alias("component_id"))
    )
    component = F.coalesce("component_id", "id")
    return rows.select("id").join(by_id, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component.isNull() | (component == F.col("id"))).alias("kept")
    )
