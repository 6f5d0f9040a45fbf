"""Unique keys saved with each load, so that the next load checks only what it brings.

A :class:`KeyIndex` keeps one row per key value: the key, its constraint and the
row that holds it.  Keys lie in buckets by their hash, one folder per bucket, and
every load adds its new keys as files of its own.  A load reads only the buckets
its keys fall in and compares full keys there; it never reads the loaded rows.
Files that wait are loaded several at a time, each keeping its place in the order,
so that the saved keys are read a few times and not once for every file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayload.operators.constraints import Constraint
from quayload.plans.load import Loader, TableRun

BUCKETS = 32
# Waiting files are loaded together up to at least so many lines.
LEAST_LINES = 10_000
_KEY = ["constraint_name", "key"]
_SAVED = "constraint_name string, key string, holder_file string, holder_line_no int, bucket int"
_LINES = "file_path string, line_no int, constraint_name string, key_values array<string>, key string, bucket int, file_no int"
CLASHES = "constraint_name string, table_name string, file_path string, line_no int, key_values array<string>, holder_file string, holder_line_no int"


def constraint_keys(rows: DataFrame, rules: list[Constraint], buckets: int = BUCKETS) -> DataFrame:
    """Every row's value for every unique key, ``file_path`` and ``line_no`` kept.

    Keys that are all NULL are left out, and primary keys with any NULL part;
    otherwise NULLs compare equal.  ``key`` is an unambiguous text of ``key_values``.
    """
    keys = []
    for c in rules:
        nulls = [F.col(k).isNull() for k in c.columns]
        left_out = reduce(lambda a, b: a | b if c.kind == "P" else a & b, nulls)
        values = F.array(*[F.col(k).cast("string") for k in c.columns])
        keys.append(F.when(~left_out, F.struct(F.lit(c.name).alias("constraint_name"), values.alias("key_values"))))
    found = rows.select("file_path", "line_no", F.inline(F.array_compact(F.array(*keys))))
    text = F.array_join(F.transform("key_values", lambda v: F.coalesce(F.concat(F.length(v).cast("string"), F.lit(":"), v), F.lit("-"))), ",")
    return found.withColumn("key", text).withColumn("bucket", F.pmod(F.xxhash64(*_KEY), F.lit(buckets)).cast("int"))


class KeyIndex:
    """The keys of one table, in the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def saved(self, buckets: list[int]) -> DataFrame:
        """The saved keys of the given buckets; no other bucket's files are read."""
        try:
            return self.spark.read.schema(_SAVED).parquet(self.root).where(F.col("bucket").isin(buckets))
        except AnalysisException:
            return self.spark.createDataFrame([], _SAVED)

    def add(self, holders: DataFrame) -> None:
        """Save keys that nothing held before, with the row that holds each."""
        columns = [c.split()[0] for c in _SAVED.split(", ")]
        holders.select(*columns).repartition("bucket").write.mode("append").partitionBy("bucket").parquet(self.root)

    def load(self, keys: DataFrame, path: str) -> DataFrame:
        """Check one load's keys against the saved ones and each other, then save the new ones.

        ``keys`` come from :func:`constraint_keys`, with each line's place in the
        order of files as ``file_no`` if there are several, and should be a written
        table; ``path`` receives what the load found.  Returns the rows whose key an earlier
        row holds, with that row.  A load's buckets are at most all of them, so
        their numbers are few.
        """
        if "file_no" not in keys.columns:
            keys = keys.withColumn("file_no", F.lit(0))
        touched = [r["bucket"] for r in keys.select("bucket").distinct().collect()]
        first = keys.groupBy(*_KEY, "bucket").agg(F.min(F.struct("file_no", "line_no", "file_path")).alias("first"))
        held = first.join(self.saved(touched).drop("bucket"), _KEY, "left").select(
            *_KEY,
            "bucket",
            F.col("holder_file").isNull().alias("is_new"),
            F.coalesce("holder_file", "first.file_path").alias("holder_file"),
            F.coalesce("holder_line_no", "first.line_no").alias("holder_line_no"),
        )
        held.write.parquet(f"{path}/held")
        held = self.spark.read.parquet(f"{path}/held")
        clashes = keys.join(held.drop("bucket", "is_new"), _KEY).where("holder_file != file_path OR holder_line_no != line_no")
        clashes.select("constraint_name", "file_path", "line_no", "key_values", "holder_file", "holder_line_no").write.parquet(f"{path}/clashes")
        # Last, so that a load that fails before can be run again.
        self.add(held.where("is_new"))
        return self.spark.read.parquet(f"{path}/clashes")


def in_turns(lines: list[int], saved: int, least: int = LEAST_LINES) -> list[int]:
    """The turn in which each file is loaded, for files of so many lines in order.

    A turn takes files until they have as many lines as everything before them, so
    the number of turns grows with the logarithm of all lines, and reading the
    saved keys in every turn costs no more than the lines themselves.
    """
    turns, turn, held = [], 0, 0
    for n in lines:
        if held >= max(saved, least):
            turn, saved, held = turn + 1, saved + held, 0
        turns.append(turn)
        held += n
    return turns


def check_files(ld: Loader) -> DataFrame:
    """Load the unique keys of every file in order of arrival and list the lines whose key is taken.

    Existing rows come first and are read once, to start the index.  Files are
    loaded in turns (see :func:`in_turns`) that read the saved keys, not the rows.
    A line that clashes still holds its other keys.
    """
    snap = ld.state.current()
    runs = [r for r in ld.stage_all() if r.status != "skipped"]
    found: dict[str, list[DataFrame]] = {}

    def check(run: TableRun) -> None:
        rules = [c for c in ld.enabled(run.name) if c.kind in ("P", "U")]
        found[run.name] = []
        if not rules:
            return
        folder = f"{ld.work_dir}/keys/{run.name}"
        index = KeyIndex(ld.spark, f"{folder}/index")
        old = ld.existing(run.name, snap).withColumns({"file_path": F.lit("target"), "line_no": F.lit(0)})
        index.add(constraint_keys(old, rules).dropDuplicates(_KEY).withColumnsRenamed({"file_path": "holder_file", "line_no": "holder_line_no"}))
        files = run.staged.groupBy("file_path").agg(F.min("arrived_at").alias("at"), F.count(F.lit(1)).alias("n")).orderBy("at", "file_path").collect()
        if not files:
            return
        turns = in_turns([f["n"] for f in files], old.count())
        # One small row per file.
        order = ld.spark.createDataFrame([(f["file_path"], i, t) for i, (f, t) in enumerate(zip(files, turns))], "file_path string, file_no int, turn int")
        keys = constraint_keys(ld.accepted_rows(run, extra=("file_path", "line_no")), rules)
        keys.join(F.broadcast(order), "file_path").write.partitionBy("turn").parquet(f"{folder}/lines")
        keys = ld.spark.read.schema(f"{_LINES}, turn int").parquet(f"{folder}/lines")
        for turn in range(turns[-1] + 1):
            clashes = index.load(keys.where(F.col("turn") == turn), f"{folder}/load-{turn}")
            found[run.name].append(clashes.withColumn("table_name", F.lit(run.name)))

    ld.each(check, runs)
    out = ld.spark.createDataFrame([], CLASHES)
    for name in sorted(found):
        for part in found[name]:
            out = out.unionByName(part)
    return out
