"""Jobs that maintain targets after a load: conditional updates, clustered
rewrites, CSV exports and re-chunked input files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayload.jobs.common import table
from quayload.operators import scan as scan_ops
from quayload.operators.transform import fill_sequence, update_where as update_where_op
from quayload.plans.state import new_work_dir
from quayload.sources.export import csv_lines, header_line, numbered_lines, write_csv


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases where a missing priority becomes P3 and a missing status New, as a hook would set them."""
    cases = table(spark, data_dir, "cases")
    return update_where_op(cases, {"priority": "'P3'", "status": "coalesce(status, 'New')"}, "priority IS NULL")


def cluster_by_key(df: DataFrame, key: str, path: str, tiebreak: str | None = None, ranges: int | None = None) -> DataFrame:
    """Rewrite ``df`` split into files by ranges of ``key``, each file sorted by it.

    Ranges come from a sample of the key (``repartitionByRange``), so each
    output file covers a narrow key range and Parquet row-group statistics let
    a filter on the key skip the other files.  ``tiebreak`` (a unique column)
    joins the range key so a very frequent key value is spread over several
    files instead of one.  Each file's key range and row count are written to
    ``<path>/_file_ranges`` (a folder readers of the table skip).
    """
    n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(key).asc_nulls_first()] + ([F.col(tiebreak).asc()] if tiebreak else [])
    df.repartitionByRange(n, *order).sortWithinPartitions(*order).write.mode("overwrite").parquet(path)
    out = df.sparkSession.read.parquet(path)
    (
        out.groupBy(F.col("_metadata.file_name").alias("file_name"))
        .agg(
            F.min(key).alias("min_key"),
            F.max(key).alias("max_key"),
            F.count(F.when(F.col(key).isNull(), True)).alias("null_keys"),
            F.count(F.lit(1)).alias("rows"),
        )
        .write.mode("overwrite")
        .parquet(f"{path}/_file_ranges")
    )
    return out


def cluster_cases_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases rewritten in account-id ranges, files sorted by account, ids splitting a frequent account."""
    path = new_work_dir(spark, "clustered") + "/cases"
    return cluster_by_key(table(spark, data_dir, "cases"), "account_id", path, tiebreak="id")


def cluster_by_keys(df: DataFrame, keys: list[str], path: str, tiebreak: str, files: int = 144) -> DataFrame:
    """Rewrite ``df`` so that a lookup by any one of ``keys`` reads few of its files.

    The rows are cut into equally large slabs by the first key, each slab into
    equally large parts by the next one, and so on; the last parts are the files.
    With two keys and n files, a value lies in about 1 of the root of n slabs, and
    in about one file of each slab.  ``tiebreak`` (a unique column) lets a frequent
    value spread over several files.  Ranks come from distributed sorts, so no
    task sees a whole slab, and every file has the same number of rows.

    Returns the written table with ``file_no``, its files' folder number.  Each
    file's rows and ranges of all keys are in ``<path>/_file_ranges``.
    """
    per_key = max(1, round(files ** (1 / len(keys))))
    total = max(df.count(), 1)
    placed, parts, before = df.withColumn("_part", F.lit(0).cast("bigint")), 1, ["_part"]
    for key in keys:
        ranked = fill_sequence(placed.withColumn("_rank", F.lit(None).cast("bigint")), "_rank", 0, order_by=[*before, key, tiebreak], flag=None)
        parts *= per_key
        placed = ranked.df.withColumn("_part", F.floor(F.col("_rank") * parts / total)).drop("_rank")
    placed = placed.withColumnRenamed("_part", "file_no").withColumn("file_no", F.col("file_no").cast("int"))
    placed.repartition("file_no").sortWithinPartitions("file_no", *keys).write.partitionBy("file_no").parquet(path)
    out = df.sparkSession.read.parquet(path)
    ranges = [f(k).alias(f"{name}_{k}") for k in keys for name, f in (("min", F.min), ("max", F.max))]
    out.groupBy("file_no").agg(F.count(F.lit(1)).alias("rows"), *ranges).write.parquet(f"{path}/_file_ranges")
    return out


def cluster_cases_by_account_and_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases rewritten so that lookups by account and by day both read few files."""
    return cluster_by_keys(table(spark, data_dir, "cases"), ["account_id", "date_entered"], new_work_dir(spark, "clustered") + "/cases", "id")


def export_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` in the loader's CSV format and return its lines, header first.

    The file is a ``<name>.csv`` folder of part files written in parallel;
    the returned lines number the header 1 and the records from 2, with no
    global sort.
    """
    write_csv(df, path)
    header = df.sparkSession.createDataFrame([(1, header_line(df))], "line_no bigint, raw string")
    return header.unionByName(numbered_lines(csv_lines(df), first=2))


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bugs table written back out as ``bugs.csv`` in the loader's format."""
    path = new_work_dir(spark, "export") + "/load/bugs.csv"
    return export_table(table(spark, data_dir, "bugs"), path)


def rechunk_csv(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Every CSV file's data lines cut into ``n`` headerless chunk files."""
    chunks = scan_ops.rechunk_csv(table(spark, data_dir, "csv_lines"), n)
    scan_ops.write_chunks(chunks, new_work_dir(spark, "chunks"))
    return chunks


# Reference SQL of update_where, for comparing results in tests.
UPDATE_WHERE_SQL = """
SELECT id, case_number, name, account_id,
       CASE WHEN priority IS NULL THEN coalesce(status, 'New') ELSE status END AS status,
       CASE WHEN priority IS NULL THEN 'P3' ELSE priority END AS priority,
       date_entered, description, deleted
FROM cases
"""
