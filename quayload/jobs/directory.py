"""Jobs that scan the load directory and load it into the targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayload.jobs.common import bindings, loader, table
from quayload.plans.files import folder_loader
from quayload.plans.load import Loader
from quayload.plans.scripts import read_scripts
from quayload.plans.state import new_work_dir
from quayload.operators import scan as scan_ops
from quayload.sources.lines import materialize_lines, read_load_directory
from quayload.spec import collect_specs, resolve_table_specs


# ------------------------------------------------------------ scanning

def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_ops.scan_csv(table(spark, data_dir, "csv_lines"))


def pad_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_ops.pad_missing(table(spark, data_dir, "csv_lines"))


def bind_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_ops.bind_header(table(spark, data_dir, "csv_lines"), table(spark, data_dir, "table_columns"))


def table_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_table_specs(table(spark, data_dir, "table_columns")).select(
        "table_name", "column_name", "position", "spark_type", "byte_width", "pad", "default_text", "nullable", "supported"
    )


def discover_load_set(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = table(spark, data_dir, "csv_lines")
    specs = collect_specs(table(spark, data_dir, "table_columns"))
    return scan_ops.discover_load_set(lines, bindings(spark, data_dir, lines), set(specs))


# ------------------------------------------------------------ loads

def load_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    ld = loader(spark, data_dir, "load")
    return ld.results(ld.load_tables())


def load_directory_files(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """The table-by-table load of the real CSV files in ``folder`` into the data folder's targets.

    ``reject_line_sum`` adds up the line numbers of each table's rejected
    lines, which shows that they don't depend on how the files were split.
    """
    lines = materialize_lines(read_load_directory(spark, folder), f"{new_work_dir(spark, 'lines')}/lines")
    ld = loader(spark, data_dir, "load-files", lines=lines)
    runs = ld.load_tables()
    results = ld.results(runs)
    if all(run.status == "skipped" for run in runs):
        return results.withColumn("reject_line_sum", F.lit(0).cast("long"))
    sums = ld.rejects().groupBy("table_name").agg(F.sum("line_no").alias("reject_line_sum"))
    return results.join(sums, "table_name", "left").fillna(0, "reject_line_sum")


def load_directory_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    ld = loader(spark, data_dir, "load-strict", strict=True)
    return ld.results(ld.load_tables())


def load_directory_phased(spark: SparkSession, data_dir: str) -> DataFrame:
    ld = loader(spark, data_dir, "load-phased")
    return ld.results(ld.load_tables_phased())


def dry_run_load(spark: SparkSession, data_dir: str) -> DataFrame:
    ld = loader(spark, data_dir, "dry-run")
    return ld.results(ld.load_tables(dry_run=True))


def load_directory_with_hooks(spark: SparkSession, data_dir: str, hooks: dict) -> DataFrame:
    """The table-by-table load with user hooks run on each whole candidate.

    ``hooks`` maps a table name to a ``DataFrame -> DataFrame`` function or to
    the text of one Spark SQL query over the temporary view of that name.  A
    hook runs after the append and the table's sequence numbering, before
    validation, and replaces only its own table.
    """
    ld = loader(spark, data_dir, "load-hooks", hooks=hooks)
    return ld.results(ld.load_tables())


def load_post_scripts(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """The table-by-table load with the post-load scripts that ``folder`` keeps, one file per table.

    A table's script is its only hook: without one, nothing numbers its keys.
    ``rows_changed`` counts the candidate rows that a script left different, also
    if the table then fails.
    """
    ld = loader(spark, data_dir, "load-scripts", scripts=read_scripts(spark, folder))
    rows = [(r.name, r.script_ran, r.rows_changed, *(r.row()[i] for i in (1, 4, 5))) for r in ld.load_tables()]
    return spark.createDataFrame(rows, "table_name string, script_ran boolean, rows_changed bigint, status string, rows_loaded bigint, error string")


def restore_table(spark: SparkSession, data_dir: str, folder: str, name: str, date_mask: str) -> DataFrame:
    """The rows of ``name`` restored from another system's full export in ``folder``.

    The export goes into an empty table with the catalog's widths, with dates in
    ``date_mask`` and large texts and binaries of any length; no hook runs and no
    constraint is checked.
    """
    spec = collect_specs(table(spark, data_dir, "table_columns"))[name]
    ld = folder_loader(spark, folder, {}, new_work_dir(spark, "restore"), specs={name: spec}, date_mask=date_mask, lob_bytes=None)
    ld.load_tables([name])
    return ld.existing(name, ld.state.current())


# Example hooks: tidy coded values before validation, the way a data team
# fixes known export quirks without editing the files.
NORMALIZE_CODES_HOOKS = {
    "cases": (
        "SELECT id, case_number, name, account_id, status, "
        "CASE WHEN upper(trim(priority)) IN ('P1', 'P2', 'P3') THEN upper(trim(priority)) ELSE priority END AS priority, "
        "date_entered, description, deleted, _source, _line_no, _filled FROM cases"
    ),
    "quotes": (
        "SELECT id, quote_num, name, account_id, trim(stage) AS stage, total, upper(trim(currency_code)) AS currency_code, "
        "valid_until, date_entered, deleted, _source, _line_no, _filled FROM quotes"
    ),
}


def custom_sql_hooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table-by-table load with the code-tidying SQL hooks of :data:`NORMALIZE_CODES_HOOKS`."""
    return load_directory_with_hooks(spark, data_dir, NORMALIZE_CODES_HOOKS)


def sequence_next_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence state after the table-by-table load: values used and the new last value.

    The load commits the advanced sequences with the tables it publishes; the
    result is read back from that written state.
    """
    ld = loader(spark, data_dir, "sequences")
    ld.load_tables()
    after = ld.state.current().sequences
    rows = []
    for r in table(spark, data_dir, "key_sequences").collect():
        last, inc = int(r["last_number"]), int(r["increment_by"])
        new_last = int(after.get(r["sequence_name"], last))
        rows.append((r["sequence_name"], (new_last - last) // inc if inc else 0, new_last))
    return spark.createDataFrame(rows, "sequence_name string, used bigint, new_last_number bigint")


def reload_same_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a second table-by-table load of the same files does to the targets the first left."""
    first = loader(spark, data_dir, "reload-1")
    first.load_tables()
    second = Loader(spark, first.inputs, new_work_dir(spark, "reload-2"), state=first.state)
    return second.results(second.load_tables())


def load_files_since(spark: SparkSession, data_dir: str, cutoff: str) -> DataFrame:
    """Table-by-table load of only the files that arrived after ``cutoff``.

    The filter reads the arrival time of every line, so Parquet statistics on
    ``arrived_at`` prune whole row groups of older files.
    """
    lines = table(spark, data_dir, "csv_lines").where(F.col("arrived_at") > F.lit(cutoff).cast("timestamp_ntz"))
    ld = loader(spark, data_dir, "since", lines=lines)
    return ld.results(ld.load_tables())


def load_bugs_numbered(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bugs table as published by the bugs part of the table-by-table load."""
    ld = loader(spark, data_dir, "bugs")
    ld.load_tables(["bugs"])
    return ld.existing("bugs", ld.state.current())


# Reference SQL of resolve_table_specs, for comparing results in tests.
RESOLVE_TABLE_SPECS_SQL = """
SELECT DISTINCT lower(table_name) AS table_name, lower(column_name) AS column_name,
       CAST(column_id AS INTEGER) AS position,
       CASE WHEN data_type IN ('VARCHAR2', 'CHAR', 'CLOB') THEN 'string'
            WHEN data_type = 'BLOB' THEN 'binary'
            WHEN data_type = 'DATE' THEN 'timestamp_ntz'
            WHEN data_type = 'NUMBER' AND data_precision IS NULL THEN 'bigint'
            WHEN data_type = 'NUMBER' AND coalesce(data_scale, 0) = 0 AND data_precision <= 9 THEN 'int'
            WHEN data_type = 'NUMBER' THEN 'decimal(' || data_precision || ',' || coalesce(data_scale, 0) || ')'
       END AS spark_type,
       CAST(CASE WHEN data_type IN ('VARCHAR2', 'CHAR') THEN data_length
                 WHEN data_type IN ('CLOB', 'BLOB') THEN 4000
                 WHEN data_type = 'DATE' THEN 32 END AS INTEGER) AS byte_width,
       data_type = 'CHAR' AS pad,
       data_default AS default_text,
       nullable = 'Y' AS nullable,
       data_type IN ('VARCHAR2', 'CHAR', 'NUMBER', 'CLOB', 'BLOB', 'DATE') AS supported
FROM table_columns
"""
