"""Takes a delivery that was merged by mistake back out of all targets.

A record's versions are its existing row and the accepted lines of all files, the
newest standing.  Without the delivery the newest version from outside it stands
again, so later deliveries keep what they brought.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayload.operators.constraints import primary_key
from quayload.operators.transform import upsert
from quayload.plans.load import Loader, TableRun
from quayload.plans.sync import NEWEST, kept

UNDONE = "table_name string, id string, action string, file_path string, line_no int, orphans bigint"


def _versions(ld: Loader, run: TableRun, in_delivery: Column) -> DataFrame:
    """Per id of the files: its newest version (``newest``) and its newest from outside the delivery (``outside``)."""
    names = [n for n in ld.schemas[run.name].names if n != "id"]
    records = ld.accepted_rows(run, extra=NEWEST).where(F.col("id").isNotNull())
    # The provenance goes into a struct of its own, where no target column can clash with it.
    row = F.struct(F.struct(*names).alias("row"), F.struct(*NEWEST).alias("source"), in_delivery.alias("undone"))
    order = F.struct(*NEWEST)
    return records.groupBy("id").agg(F.max_by(row, order).alias("newest"), F.max_by(row, F.when(~in_delivery, order)).alias("outside"))


def _naming(ld: Loader, parent: str, after: dict[str, DataFrame]) -> DataFrame | None:
    """How many standing rows name each record of ``parent`` by an enabled foreign key: ``id``, ``orphans``."""
    key = primary_key(ld.constraints, parent)
    if key is None or key.columns != ("id",):
        return None
    parts = []
    for name, rows in after.items():
        columns = sorted({c.columns[0] for c in ld.enabled(name) if c.kind == "R" and c.parent == parent and len(c.columns) == 1})
        if columns:
            # A row that names a record in two columns counts once.
            parts.append(rows.select(F.explode(F.array_distinct(F.array(*columns))).alias("id")).groupBy("id").count())
    if not parts:
        return None
    return reduce(DataFrame.union, parts).groupBy("id").agg(F.sum("count").alias("orphans"))


def undo_delivery(ld: Loader, in_delivery: Column) -> DataFrame:
    """Publish all targets merged with every file, then again without the delivery.

    ``in_delivery`` is a condition on ``arrived_at``, ``file_path`` and ``line_no``, true
    or false for every line.  No constraint is enforced.  Returns one row per table and
    id that stood in a version of the delivery: ``action`` is ``restored`` or
    ``removed``; ``file_path`` and ``line_no`` name the version that stands now
    (``target`` and 0 for the existing row); ``orphans`` counts the rows that still name
    a removed record.
    """
    snap = ld.state.current()
    runs = [r for r in ld.stage_all() if r.status != "skipped" and any(c.column_name == "id" for c in ld.bindings[r.name].columns)]
    after = {n: ld.existing(n, snap) for n in ld.schemas}
    versions: dict[str, DataFrame] = {}
    restored: dict[str, str] = {}

    def merge(run: TableRun) -> None:
        name, existing = run.name, ld.existing(run.name, snap)
        versions[name] = found = kept(_versions(ld, run, in_delivery), f"{ld.work_dir}/versions/{name}")
        run.segment, run.rewrite = ld.state.segment_path(name), True
        upsert(existing, found.select("id", "newest.row.*"), ["id"]).write.parquet(run.segment)
        restored[name] = ld.state.segment_path(name)
        upsert(existing, found.where("outside IS NOT NULL").select("id", "outside.row.*"), ["id"]).write.parquet(restored[name])
        after[name] = ld.spark.read.schema(ld.schemas[name]).parquet(restored[name])

    ld.each(merge, runs)
    ld.publish(runs, snap)
    for run in runs:
        run.segment = restored[run.name]
    ld.publish(runs, ld.state.current())

    out = ld.spark.createDataFrame([], UNDONE)
    for run in runs:
        undone = versions[run.name].where("newest.undone").select("id", F.col("outside.source").alias("source"))
        old = ld.existing(run.name, snap).select("id", F.lit(True).alias("old"))
        rows = undone.join(old, "id", "left").withColumn("removed", F.col("source").isNull() & F.col("old").isNull())
        naming = _naming(ld, run.name, after)
        rows = rows.withColumn("orphans", F.lit(0)) if naming is None else rows.join(naming, "id", "left")
        from_target = F.col("source").isNull() & ~F.col("removed")
        out = out.union(
            rows.select(
                F.lit(run.name),
                F.col("id").cast("string"),
                F.when(F.col("removed"), "removed").otherwise("restored"),
                F.when(from_target, "target").otherwise(F.col("source.file_path")),
                F.when(from_target, 0).otherwise(F.col("source.line_no")),
                F.when(F.col("removed"), F.coalesce("orphans", F.lit(0))).otherwise(0).cast("bigint"),
            )
        )
    return out
