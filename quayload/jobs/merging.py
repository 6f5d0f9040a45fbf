"""Jobs that find repeated and re-sent records and merge files into targets by id.

Exports arrive as several files days apart and re-send records, so the same
id can come several times.  The latest version of a record is the line with
the latest ``arrived_at``, then the greatest ``file_path``, then the greatest
``line_no``; it is found with an aggregation (``max_by``), whose map-side
partial step collapses a frequent id before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayload.jobs.common import loader, table
from quayload.operators import scan as scan_ops
from quayload.operators.changes import field_changes
from quayload.operators.duplicates import plain_name, repointed, superseded
from quayload.operators.history import version_history
from quayload.operators.transform import latest_per_key, upsert as upsert_op
from quayload.plans.deliveries import undo_delivery as undo
from quayload.plans.load import Loader, TableRun
from quayload.plans.sync import merged_winners, sync_tables

_ORDER = ["arrived_at", "file_path", "line_no"]


def _parsed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed data lines with their header-length fields and arrival time."""
    lines = table(spark, data_dir, "csv_lines")
    return scan_ops.scan_csv(lines, keep=("arrived_at",)).where(~F.col("malformed"))


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records (equal field arrays) that occur on two or more lines of a table's files."""
    recs = _parsed_records(spark, data_dir)
    return (
        recs.groupBy("table_name", "fields")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("file_path").alias("files"))
        .where(F.col("copies") > 1)
    )


def find_resent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose record an earlier line of the same table already sent.

    The earliest line of every repeated record comes from one aggregation;
    lines are then matched to it by an equi-join on the record.
    """
    recs = _parsed_records(spark, data_dir)
    order = F.struct(*[F.col(c) for c in _ORDER])
    first = (
        recs.groupBy("table_name", "fields")
        .agg(
            F.min_by(F.struct("file_path", "line_no"), order).alias("first"),
            F.count(F.lit(1)).alias("copies"),
        )
        .where(F.col("copies") > 1)
        .select("table_name", "fields", F.col("first.file_path").alias("first_file_path"), F.col("first.line_no").alias("first_line_no"))
    )
    matched = recs.join(first, ["table_name", "fields"])
    return matched.where(
        (F.col("file_path") != F.col("first_file_path")) | (F.col("line_no") != F.col("first_line_no"))
    ).select(
        "table_name",
        "file_path",
        "line_no",
        "first_file_path",
        "first_line_no",
        (F.col("file_path") == F.col("first_file_path")).alias("same_file"),
    )


def compact_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest accepted line of every id in every table that binds, with its version count."""
    ld = loader(spark, data_dir, "compact")
    parts = []
    for run in ld.stage_all():
        bound = {c.column_name for c in ld.bindings[run.name].columns if c is not None}
        if run.status == "skipped" or "id" not in bound:
            continue
        acc = run.staged.where(F.col("reject").isNull() & F.col("id").isNotNull())
        latest = latest_per_key(acc.select("table_name", "id", *_ORDER), ["table_name", "id"], _ORDER)
        parts.append(latest.select("table_name", "id", "file_path", "line_no", F.col("versions").cast("bigint")))
    if not parts:
        return spark.createDataFrame([], "table_name string, id string, file_path string, line_no int, versions bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _merge_files(ld: Loader, name: str) -> DataFrame:
    """Upsert a table's accepted lines into its existing rows by id and write the result."""
    (run,) = ld.stage_all([name])
    target_cols = ld.schemas[name].names
    source = ld.accepted_rows(run, extra=("arrived_at", "file_path", "line_no")).where(F.col("id").isNotNull())
    latest = latest_per_key(source.select(*target_cols, *_ORDER), ["id"], _ORDER, count_as=None)
    existing = ld.existing(name, ld.state.current())
    merged = upsert_op(existing, latest.select(*target_cols), ["id"])
    path = f"{ld.work_dir}/merged/{name}"
    merged.write.mode("overwrite").parquet(path)
    return ld.spark.read.parquet(path)


def merge_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts after re-sent accounts replace their rows and new accounts are added."""
    return _merge_files(loader(spark, data_dir, "merge-accounts"), "accounts")


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts after the contact files win over the existing rows by id."""
    return _merge_files(loader(spark, data_dir, "upsert-contacts"), "contacts")


def sync_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every target brought up to date from the files, and what became of each id's newest record."""
    return sync_tables(loader(spark, data_dir, "sync"))


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's successive versions with their periods of validity, as written once.

    The existing row is an account's oldest version; each delivery that changes it
    adds one.
    """
    ld = loader(spark, data_dir, "account-history")
    (run,) = ld.stage_all(["accounts"])
    names = ld.schemas["accounts"].names
    old = ld.existing("accounts", ld.state.current()).select(
        *names, F.lit(None).cast("timestamp_ntz").alias("arrived_at"), F.lit("").alias("file_path"), F.lit(0).alias("line_no")
    )
    if run.status != "skipped":
        old = old.unionByName(ld.accepted_rows(run, extra=tuple(_ORDER)).where(F.col("id").isNotNull()).select(*names, *_ORDER))
    path = f"{ld.work_dir}/history/accounts"
    version_history(old, "id", "arrived_at", ["file_path", "line_no"]).write.parquet(path)
    return spark.read.parquet(path)


def preview_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the files would change in existing records, field by field; no target is touched.

    Each id's newest accepted line is compared with the target row of that id in the
    columns that the header names.
    """
    ld = loader(spark, data_dir, "preview")
    snap = ld.state.current()
    out = spark.createDataFrame([], "table_name string, id string, column_name string, old_value string, new_value string")
    for run in ld.stage_all():
        header = [c.column_name for c in ld.bindings[run.name].columns if c is not None]
        if run.status == "skipped" or "id" not in header:
            continue
        winners = merged_winners(ld, run, ld.existing(run.name, snap), keep_old=True).where("NOT _new")
        changes = field_changes(winners, "id", [c for c in header if c != "id"])
        out = out.union(changes.select(F.lit(run.name), F.col("id").cast("string"), "column_name", "old_value", "new_value"))
    return out


def merge_duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge accounts that were entered twice; one row per removed account and what moved from it.

    Accounts with the same name and country are one account.  The remaining accounts
    and the repointed cases, contacts and quotes are published together; the removed
    accounts are kept under ``removed`` in the job's folder.  Contacts of merged accounts
    may then share an address, which :mod:`quayload.jobs.validation` reports.
    """
    ld = loader(spark, data_dir, "duplicate-accounts")
    snap = ld.state.current()
    accounts = _merge_files(ld, "accounts")
    same = {"name": plain_name(F.col("name")), "country": F.col("billing_country")}
    # Every following step reads the few moved ids.
    moved_path = f"{ld.work_dir}/moved"
    superseded(accounts.where("deleted = 0"), "id", same, "date_entered").write.parquet(moved_path)
    moved = spark.read.parquet(moved_path)
    accounts.join(moved, "id").write.parquet(f"{ld.work_dir}/removed/accounts")

    runs = [TableRun(name, segment=ld.state.segment_path(name), rewrite=True) for name in ("accounts", "cases", "contacts", "quotes")]
    counts = moved

    def publishable(run: TableRun) -> None:
        if run.name == "accounts":
            rows = accounts.join(moved, "id", "left_anti")
        else:
            rows = repointed(ld.existing(run.name, snap), "account_id", moved, "id")
        rows.select(*ld.schemas[run.name].names).write.parquet(run.segment)

    ld.each(publishable, runs)
    ld.publish(runs, snap)
    for run in runs[1:]:
        named = ld.existing(run.name, snap).groupBy(F.col("account_id").alias("id")).agg(F.count(F.lit(1)).alias(run.name))
        counts = counts.join(named, "id", "left")
    return counts.select("id", "survivor_id", *[F.coalesce(r.name, F.lit(0)).cast("bigint").alias(r.name) for r in runs[1:]])


def undo_delivery(spark: SparkSession, data_dir: str, since: str = "2026-07-10", before: str = "2026-07-19") -> DataFrame:
    """Merge all files, then take back those that arrived from ``since`` to before ``before``."""
    arrived = F.col("arrived_at")
    return undo(loader(spark, data_dir, "undo-delivery"), (arrived >= F.lit(since).cast("timestamp_ntz")) & (arrived < F.lit(before).cast("timestamp_ntz")))
