"""Post-load transforms: conditional updates, sequence numbering, merges.

These run on whole candidate tables (existing rows plus the accepted new
ones), the way a post-load hook in a relational database would.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# NULL rows that one task sorts and numbers.
ROWS_PER_RANGE = 250_000


def update_where(df: DataFrame, assignments: dict[str, Column | str], condition: Column | str) -> DataFrame:
    """Assign expressions on rows matching ``condition``; leave the rest.

    Every right-hand side reads the row as it was before the update, as in
    ``UPDATE t SET a = x, b = y WHERE cond``.  A NULL condition does not match.
    """
    cond = F.expr(condition) if isinstance(condition, str) else condition
    hit = F.coalesce(cond, F.lit(False))
    cols = []
    for name in df.columns:
        if name in assignments:
            e = assignments[name]
            e = F.expr(e) if isinstance(e, str) else e
            cols.append(F.when(hit, e).otherwise(F.col(name)).cast(df.schema[name].dataType).alias(name))
        else:
            cols.append(F.col(name))
    unknown = set(assignments) - set(df.columns)
    if unknown:
        raise ValueError(f"no such columns: {sorted(unknown)}")
    return df.select(*cols)


@dataclass(frozen=True)
class FillResult:
    df: DataFrame
    used: int
    first: int | None
    last: int | None


def fill_sequence(
    df: DataFrame,
    column: str,
    start: int,
    increment: int = 1,
    order_by: list[str] | None = None,
    flag: str | None = "filled",
    rows_per_range: int = ROWS_PER_RANGE,
) -> FillResult:
    """Give every NULL in ``column`` a distinct next sequence value.

    The k-th NULL row in ``order_by`` order (which must be unique) receives
    ``start + (k - 1) * increment``; other rows keep their value.  The NULL
    rows are sorted into ranges of about ``rows_per_range`` rows and saved once
    in the checkpoint folder with their place in their range; the earlier
    ranges' sizes are then added.  So every range is a task of its own, however
    many there are.
    """
    order_by = order_by or [c for c in df.columns if c != column]
    order = [F.col(c).asc_nulls_first() for c in order_by]
    nulls = df.where(F.col(column).isNull())
    kept = df.where(F.col(column).isNotNull())
    n = nulls.count()
    if flag:
        kept = kept.withColumn(flag, F.lit(False))
    if n == 0:
        return FillResult(kept, 0, None, None)
    placed = (
        nulls.repartitionByRange(math.ceil(n / rows_per_range), *order)
        .sortWithinPartitions(*order)
        # The row's number in its partition, below the partition's own number.
        .withColumn("_place", F.monotonically_increasing_id())
        .withColumns({"_range": F.shiftright("_place", 33), "_place": F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))})
        .checkpoint()
    )
    before, running = [], 0
    for r in placed.groupBy("_range").count().orderBy("_range").collect():
        before.append((r["_range"], running))
        running += r["count"]
    offsets = df.sparkSession.createDataFrame(before, "_range bigint, _before bigint")
    value = F.lit(int(start)) + (F.col("_before") + F.col("_place")) * F.lit(int(increment))
    # One row per range, so the table is small whatever the number of rows.
    numbered = placed.join(F.broadcast(offsets), "_range").withColumn(column, value.cast(df.schema[column].dataType))
    if flag:
        numbered = numbered.withColumn(flag, F.lit(True))
    out = kept.unionByName(numbered.select(*kept.columns))
    return FillResult(out, n, int(start), int(start) + (n - 1) * int(increment))


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], count_as: str | None = "versions") -> DataFrame:
    """The row with the greatest ``order`` values for every key, plus its count.

    An aggregation with ``max_by`` rather than a window: map-side partial
    aggregation collapses a hot key before the shuffle.
    """
    payload = [c for c in df.columns if c not in keys]
    agg = [F.max_by(F.struct(*payload), F.struct(*[F.col(c) for c in order])).alias("_w")]
    if count_as:
        agg.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*agg)
    return out.select(*keys, "_w.*", *([count_as] if count_as else []))


def upsert(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Replace target rows whose key matches a source row; add the others.

    The source must hold each key once (see :func:`latest_per_key`) and no
    NULL key, since NULL never matches.  The source row wins in every
    column, NULLs included.  One shuffle on the key per side.
    """
    src = source.select(*target.columns)
    survivors = target.join(src.select(*keys), on=keys, how="left_anti")
    return survivors.unionByName(src)
