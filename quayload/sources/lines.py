"""Reading a load directory of CSV files as a *lines* DataFrame.

The loader works on one row per line of every file: ``file_path`` (relative,
``<root>/<name>.csv/<part>``), ``line_no`` (1-based), ``raw`` and
``arrived_at``.  :func:`read_load_directory` builds that from files with
Spark's text source, which splits large files on line boundaries.  Line
numbers are computed without a global sort: every input split is numbered
from its first row id, and the line counts of the earlier splits of the same
file (a window over one row per split) give its offset.  The split table
is broadcast when its row count, bounded from the file listing, is small,
so the lines themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayload.operators.scan import DEFAULT_ROOT

# The part of a file URI kept as its relative name: `<name>.csv/<part>` for a
# folder of part files, or the file name itself.
_RELATIVE = r"([^/]+\.csv/[^/]+|[^/]+)$"

# Most split rows broadcast to every task: a row is a file URI, its
# relative name and four longs, so this stays near a hundred megabytes.  Larger inputs (or
# larger spark.sql.files.maxPartitionBytes settings) join by a shuffle.
BROADCAST_SPLIT_LIMIT = 250_000


def split_bound(text: DataFrame) -> int:
    """An upper bound on the (file, split) pieces of a file scan.

    Every file is cut into pieces of at most the split size and the pieces
    are packed into scan partitions of at most that size, so there are no
    more pieces than files plus partitions.  Both come from the listing the
    driver already holds; no job runs.
    """
    return len(text.inputFiles()) + text.rdd.getNumPartitions()


def read_load_directory(spark: SparkSession, path: str, root: str = DEFAULT_ROOT, spread_lines: bool = True) -> DataFrame:
    """Every line of every file directly in ``path`` or in its ``<name>.csv`` folders.

    Only a line feed ends a line; a carriage return belongs to the text.
    ``arrived_at`` is the file's modification time.  Hidden files (``.`` or
    ``_`` prefixes, such as ``_SUCCESS``) are skipped by Spark's listing.
    With ``spread_lines``, numbered lines of a scan with fewer partitions
    than cores are spread over the cores (see :func:`spread`); the scan's
    partition count is read from its plan, so deciding runs no job.
    """
    source = spark.read.text(f"{path.rstrip('/')}/*", lineSep="\n")
    text = source.select(
        F.col("value").alias("raw"),
        F.col("_metadata.file_path").alias("_uri"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
        F.monotonically_increasing_id().alias("_rid"),
    )
    splits = text.groupBy("_uri", "_block").agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_uri").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # The relative name depends on the file only: computed once per split,
    # not once per line.
    splits = splits.select(
        "*",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.concat(F.lit(root.rstrip("/") + "/"), F.regexp_extract("_uri", _RELATIVE, 1)).alias("file_path"),
    )
    small = split_bound(source) <= BROADCAST_SPLIT_LIMIT
    numbered = text.join(F.broadcast(splits) if small else splits, ["_uri", "_block"])
    out = numbered.select(
        "file_path",
        (F.col("_before") + F.col("_rid") - F.col("_first") + 1).cast("int").alias("line_no"),
        "raw",
        "arrived_at",
    )
    cores = spark.sparkContext.defaultParallelism
    if spread_lines and source.rdd.getNumPartitions() < cores:
        return out.repartition(cores)
    return out


def materialize_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write the lines once as Parquet and read them back.

    Several steps of a load read the lines; a written copy keeps their line
    numbers fixed and cuts the lineage back to the files.
    """
    lines.write.mode("overwrite").parquet(path)
    return lines.sparkSession.read.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread an under-partitioned input over the cluster's cores.

    Parsing and converting lines is CPU work that runs inside the scan's
    tasks, so an input of few large files (one task each) would leave cores
    idle.  Such an input is repartitioned round-robin, one small shuffle;
    an input already split into at least as many partitions as there are
    cores, as any large input is, passes through unchanged.  ``df`` should
    be a plain scan: counting the partitions of a plan with exchanges runs
    them.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
