"""Brings targets up to date from re-sent records: the newest record per id wins.

Every accepted record is staged as a load does it.  Of each id's records the
newest one is merged over the target row of that id, or added.  Records that
would break a constraint are set aside with its name, and the rest is published
for all tables at once.  Parents go before their children, so a child whose
parent was set aside is set aside too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayload.operators.constraints import Constraint, primary_key
from quayload.operators.transform import fill_sequence, latest_per_key
from quayload.plans.load import Loader, TableRun

NEWEST = ("arrived_at", "file_path", "line_no")


def unused_numbers(df: DataFrame, column: str, used: DataFrame, last: int, step: int, order_by: list[str]) -> tuple[DataFrame, int]:
    """Number the NULLs of ``column`` with sequence values after ``last`` that ``used`` doesn't hold.

    Returns the rows and the last value handed out.  ``used`` has one column of
    numbers.  Only those that the sequence could hand out next are looked at.
    """
    placed = fill_sequence(df.withColumn("_place", F.when(F.col(column).isNotNull(), F.lit(-1)).cast("bigint")), "_place", 0, order_by=order_by, flag=None)
    if not placed.used:
        return df, last
    number = F.col(used.columns[0]).cast("decimal(38,0)")
    ahead = used.select(((number - last) / step).alias("k"), ((number - last) % step).alias("rest")).where("k > 0 AND rest = 0")
    taken = ahead.select(F.col("k").cast("decimal(38,0)").alias("k")).distinct()
    # With as many spare steps as numbers are taken, enough stay free.
    steps = placed.used + taken.count()
    free = df.sparkSession.range(1, steps + 1).join(taken.where(F.col("k") <= steps).select(F.col("k").cast("bigint").alias("id")), "id", "left_anti")
    ranked = fill_sequence(free.withColumn("_place", F.lit(None).cast("bigint")), "_place", 0, order_by=["id"], flag=None).df
    given = ranked.where(F.col("_place") < placed.used).withColumnRenamed("id", "_step")
    end = last + step * given.agg(F.max("_step")).first()[0]
    value = (F.lit(last) + F.col("_step") * F.lit(step)).cast(df.schema[column].dataType)
    out = placed.df.join(given, "_place", "left").withColumn(column, F.coalesce(F.col(column), value))
    return out.select(*df.columns), end


def _all(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)


def merged_winners(ld: Loader, run: TableRun, existing: DataFrame, keep_old: bool = False) -> DataFrame:
    """Each id's newest accepted record as the target row it would become.

    Columns that the header names come from the record, NULLs too; the others keep
    the old row's value, or take their default in a new row.  A NULL sequence
    column keeps the old row's number.  ``_new`` marks rows without an old one;
    ``keep_old`` adds the old row as the struct ``_old``.
    """
    names = ld.schemas[run.name].names
    header = {c.column_name for c in ld.bindings[run.name].columns}
    records = ld.accepted_rows(run, extra=NEWEST).where(F.col("id").isNotNull())
    winners = latest_per_key(records.select(*names, *NEWEST), ["id"], list(NEWEST), count_as=None)
    old = existing.select(F.col("id").alias("_id"), F.struct(*names).alias("_old"))
    joined = winners.join(old, F.col("id") == F.col("_id"), "left")
    seq = ld.sequences.get(run.name)

    def value(c: str) -> Column:
        if c not in header:
            return F.when(F.col("_id").isNotNull(), F.col(f"_old.{c}")).otherwise(F.col(c))
        if seq is not None and c == seq.column:
            return F.coalesce(F.col(c), F.col(f"_old.{c}"))
        return F.col(c)

    return joined.select(*[value(c).alias(c) for c in names], F.col("_id").isNull().alias("_new"), *[F.col(c).alias(f"_{c}") for c in NEWEST], *(["_old"] if keep_old else []))


def clashing_ids(winners: DataFrame, existing: DataFrame, c: Constraint) -> DataFrame:
    """Ids of winners whose key another winner or another id's existing row holds.

    Both sides are reduced to one row per key before they meet, so a key that
    many rows share doesn't multiply them.  NULLs compare equal unless the whole
    key is NULL.
    """
    keys = list(c.columns)
    present = ~_all([F.col(k).isNull() for k in keys])
    ours = winners.where(present).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    theirs = existing.where(present).groupBy(*keys).agg(F.min("id").alias("_low"), F.max("id").alias("_high"))

    def on(other: str) -> Column:
        return _all([F.col(f"w.{k}").eqNullSafe(F.col(f"{other}.{k}")) for k in keys])

    held = ours.alias("w").join(theirs.alias("t"), on("t"), "left").select("w.*", "_low", "_high").where("_n > 1 OR _low IS NOT NULL")
    same = winners.where(present).select("id", *keys).alias("w").join(held.alias("h"), on("h"))
    return same.where("_n > 1 OR _low != id OR _high != id").select("id")


def broken_constraints(ld: Loader, winners: DataFrame, existing: DataFrame, rules: list[Constraint], parents: dict[str, DataFrame]) -> DataFrame:
    """One row per winner and constraint it would break: ``id``, ``constraint_name``."""
    parts = []
    checks = [c for c in rules if c.kind == "C"]
    if checks:
        names = F.array_compact(F.array(*[F.when(~F.coalesce(F.expr(c.condition), F.lit(True)), F.lit(c.name)) for c in checks]))
        parts.append(winners.select("id", F.explode(names).alias("constraint_name")))
    for c in rules:
        if c.kind in ("P", "U") and c.columns != ("id",):
            found = clashing_ids(winners, existing, c)
            if c.kind == "P":
                found = found.union(winners.where(~_all([F.col(k).isNotNull() for k in c.columns])).select("id"))
        elif c.kind == "R":
            keyed = winners.where(_all([F.col(k).isNotNull() for k in c.columns]))
            key = primary_key(ld.constraints, c.parent)
            found = keyed.select("id")
            if c.parent in parents and key is not None:
                # A parent that many children name is looked up once.
                names = list(c.columns)
                held = parents[c.parent].select(*[F.col(p).alias(k) for p, k in zip(key.columns, names)])
                found = keyed.join(keyed.select(*names).distinct().join(held, names, "left_anti"), names, "left_semi").select("id")
        else:
            continue
        parts.append(found.select("id", F.lit(c.name).alias("constraint_name")))
    if not parts:
        return winners.select("id", F.lit(None).cast("string").alias("constraint_name")).limit(0)
    return reduce(DataFrame.unionByName, parts)


def _parents_first(ld: Loader, names: list[str]) -> list[list[str]]:
    """The tables in groups, each after the groups that hold its parents; a cycle is refused."""
    above = {n: {c.parent for c in ld.enabled(n) if c.kind == "R" and c.parent in names} for n in names}
    groups: list[list[str]] = []
    while above:
        free = sorted(n for n, parents in above.items() if not parents & above.keys())
        if not free:
            raise ValueError(f"foreign keys of {sorted(above)} form a cycle, so none can be synced first")
        groups.append(free)
        for n in free:
            del above[n]
    return groups


def sync_tables(ld: Loader) -> DataFrame:
    """Sync every table that binds and whose header has ``id``; publish all of them as one version.

    Returns one row per table and winning id: ``table_name``, ``id``, ``action``
    (``inserted``, ``updated`` or ``set_aside``) and the smallest constraint broken.
    The set-aside records are kept under ``set_aside`` in the loader's folder, the
    lines that never passed staging under ``rejects``.
    """
    spark, snap = ld.spark, ld.state.current()
    runs = {r.name: r for r in ld.stage_all() if r.status != "skipped"}
    runs = {n: r for n, r in runs.items() if any(c.column_name == "id" for c in ld.bindings[n].columns)}
    after = {n: ld.existing(n, snap) for n in ld.schemas}

    def sync(run: TableRun) -> None:
        name, names = run.name, ld.schemas[run.name].names
        existing = ld.existing(name, snap)
        winners = kept(merged_winners(ld, run, existing), f"{ld.work_dir}/winners/{name}")
        seq = ld.sequences.get(name)
        if seq is not None:
            used = existing.select(seq.column).union(winners.select(seq.column))
            numbered, last = unused_numbers(winners, seq.column, used, snap.sequences[seq.name], seq.increment, [*(f"_{c}" for c in NEWEST[1:]), "id"])
            if last != snap.sequences[seq.name]:
                run.drawn[seq.name] = last
                winners = kept(numbered, f"{ld.work_dir}/numbered/{name}")
        broken = broken_constraints(ld, winners, existing, ld.enabled(name), after).groupBy("id").agg(F.min("constraint_name").alias("constraint_name"))
        action = F.when(F.col("constraint_name").isNotNull(), "set_aside").when(F.col("_new"), "inserted").otherwise("updated")
        decided = kept(winners.join(broken, "id", "left").withColumn("action", action), f"{ld.work_dir}/decided/{name}")
        decided.where("action = 'set_aside'").select("constraint_name", *names).write.parquet(f"{ld.work_dir}/set_aside/{name}")
        passed = decided.where("action != 'set_aside'")
        run.segment, run.rewrite = ld.state.segment_path(name), True
        existing.join(passed.select("id"), "id", "left_anti").select(*names).unionByName(passed.select(*names)).write.parquet(run.segment)
        after[name] = spark.read.schema(ld.schemas[name]).parquet(run.segment)

    for group in _parents_first(ld, sorted(runs)):
        ld.each(sync, [runs[n] for n in group])
    ld.publish(list(runs.values()), snap)
    out = spark.createDataFrame([], "table_name string, id string, action string, constraint_name string")
    for name in runs:
        rows = spark.read.parquet(f"{ld.work_dir}/decided/{name}")
        out = out.union(rows.select(F.lit(name), F.col("id").cast("string"), "action", "constraint_name"))
    return out


def kept(df: DataFrame, path: str) -> DataFrame:
    """The same rows, written once since several steps read them."""
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
