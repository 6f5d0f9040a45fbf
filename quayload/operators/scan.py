"""Scanning a load directory: files, records, headers and header binding.

The input is a *lines* DataFrame with one row per line of every file in the
load directory: ``file_path``, ``line_no`` (1-based, line 1 is the header),
``raw`` (the text without its newline) and ``arrived_at``.  Either
:func:`quayload.sources.lines.read_lines_table` or
:func:`quayload.sources.lines.read_load_directory` produces it.

A CSV file is any file in a ``<name>.csv`` folder of part files directly
under the load directory (or a plain ``<name>.csv`` file there).  All part
files of one ``<name>.csv`` make one source for table ``<name>``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayload.functions.record import clean_line, count_fields, fit_fields, is_record, split_fields
from quayload.spec import SUPPORTED_TYPES, ColumnSpec, TableSpec

DEFAULT_ROOT = "load"


def csv_table_name(file_path: F.Column, root: str = DEFAULT_ROOT) -> F.Column:
    """``<name>`` for files of ``<root>/<name>.csv``, else NULL."""
    prefix = re.escape(root.rstrip("/"))
    pattern = "^" + prefix + r"/([^/]+)\.csv(?:/[^/]+)?$"
    name = F.regexp_extract(file_path, pattern, 1)
    return F.when(name != "", name)


def csv_files_of(table_name: str, root: str = DEFAULT_ROOT) -> F.Column:
    """True for lines of ``<root>/<table_name>.csv`` files.

    A plain prefix test, which Parquet scans evaluate against row-group
    statistics, so the lines of other tables are skipped without reading
    them when the lines are stored grouped by file.
    """
    return F.col("file_path").startswith(f"{root.rstrip('/')}/{table_name}.csv")


def records(lines: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Every non-empty line of every CSV file, cleaned and parsed.

    Adds ``table_name``, ``line`` (no byte-order mark or carriage return),
    ``is_header``, ``malformed``, ``all_fields`` (every field, NULL when
    malformed) and ``n_fields``.  Empty lines are skipped; a data line equal
    to the header is kept.  No shuffle: this is one narrow stage.
    """
    cleaned, record, parsed = _record_columns(lines.sparkSession.sparkContext, root)
    filled = lines.select(*cleaned).where(F.col("table_name").isNotNull() & (F.col("line") != ""))
    # The record test reads the whole line; it is a column of its own so
    # that it runs once per line, not once per use.
    return filled.select("*", record).select(*parsed)


@lru_cache(maxsize=16)
def _record_columns(context: SparkContext, root: str) -> tuple[list[Column], Column, list[Column]]:
    """The expressions of :func:`records`, kept for later files; they belong to ``context``."""
    cleaned = [
        *[F.col(c) for c in ("file_path", "line_no", "raw", "arrived_at")],
        csv_table_name(F.col("file_path"), root).alias("table_name"),
        clean_line(F.col("raw")).alias("line"),
    ]
    ok = F.col("_record")
    parsed = [
        *[F.col(c) for c in ("file_path", "line_no", "raw", "arrived_at", "table_name", "line")],
        (F.col("line_no") == 1).alias("is_header"),
        (~ok).alias("malformed"),
        F.when(ok, split_fields(F.col("line"))).alias("all_fields"),
        F.when(ok, count_fields(F.col("line"))).alias("n_fields"),
    ]
    return cleaned, is_record(F.col("line")).alias("_record"), parsed


def headers(lines: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """One header per CSV table: ``table_name``, ``header`` (array of names).

    All part files of a table share one header, so the first file's line 1
    stands for the table.  The result has one row per table.
    """
    first = (
        records(lines, root)
        .where("is_header")
        .groupBy("table_name")
        .agg(F.min_by(F.struct("malformed", "all_fields"), F.col("file_path")).alias("h"))
    )
    return first.select("table_name", F.col("h.all_fields").alias("header"), F.col("h.malformed").alias("header_malformed"))


def _width_map(widths: dict[str, int]) -> F.Column:
    if not widths:
        return F.create_map().cast("map<string,int>")
    kv: list[F.Column] = []
    for name, n in sorted(widths.items()):
        kv += [F.lit(name), F.lit(int(n))]
    return F.create_map(*kv)


def header_widths(lines: DataFrame, root: str = DEFAULT_ROOT) -> dict[str, int]:
    """Field count of each table's header (one small row per table)."""
    rows = headers(lines, root).select("table_name", F.size("header").alias("n")).collect()
    return {r["table_name"]: (r["n"] if r["n"] is not None and r["n"] >= 0 else 0) for r in rows}


def scan_csv(lines: DataFrame, root: str = DEFAULT_ROOT, widths: dict[str, int] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse every data line into a header-length field array.

    Columns: file_path, line_no, table_name, fields, malformed, then the
    ``keep`` columns of the lines (such as ``arrived_at``).  Missing trailing
    fields are NULL, surplus fields dropped, and malformed lines have
    ``fields`` NULL.  Repeats are kept.
    """
    widths = header_widths(lines, root) if widths is None else widths
    width = _width_map(widths)[F.col("table_name")]
    return (
        records(lines, root)
        .where(~F.col("is_header"))
        .select(
            "file_path",
            "line_no",
            "table_name",
            F.when(~F.col("malformed"), fit_fields(F.col("all_fields"), width)).alias("fields"),
            "malformed",
            *keep,
        )
    )


def pad_missing(lines: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Well-formed data lines with fewer fields than their header, NULL-padded."""
    widths = header_widths(lines, root)
    width = _width_map(widths)[F.col("table_name")]
    return (
        records(lines, root)
        .where(~F.col("is_header") & ~F.col("malformed"))
        .withColumn("n_columns", width)
        .where(F.col("n_fields") < F.col("n_columns"))
        .select(
            "file_path",
            "line_no",
            "table_name",
            F.col("n_fields").cast("int").alias("n_fields"),
            F.col("n_columns").cast("int").alias("n_columns"),
            fit_fields(F.col("all_fields"), F.col("n_columns")).alias("fields"),
        )
    )


# ---------------------------------------------------------------- binding

def bind_header(lines: DataFrame, table_columns: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Bind each table's header names to its target's catalog columns.

    One row per header position: table_name, position, header_name,
    column_name (catalog name, NULL if none), data_type and status, one of
    ``no_table``, ``unknown``, ``repeated``, ``unsupported`` or ``bound``.
    Names match ignoring case; order is free.
    """
    hdr = headers(lines, root).select(
        "table_name", F.posexplode_outer("header").alias("pos", "header_name")
    ).where(F.col("pos").isNotNull())
    catalog = table_columns.select("table_name", "column_name", "data_type").dropDuplicates(["table_name", "column_name"])
    targets = catalog.select(F.col("table_name").alias("target")).distinct()
    cols = catalog.select(
        F.col("table_name").alias("c_table"),
        F.col("column_name").alias("c_column"),
        F.col("data_type").alias("c_type"),
    )
    joined = (
        hdr.join(targets, F.upper(hdr.table_name) == targets.target, "left")
        .join(
            cols,
            (F.upper(F.col("table_name")) == F.col("c_table")) & (F.upper(F.col("header_name")) == F.upper(F.col("c_column"))),
            "left",
        )
    )
    first_pos = F.min("pos").over(Window.partitionBy("table_name", "c_column"))
    status = (
        F.when(F.col("target").isNull(), "no_table")
        .when(F.col("c_column").isNull(), "unknown")
        .when(F.col("pos") > first_pos, "repeated")
        .when(~F.col("c_type").isin(*SUPPORTED_TYPES), "unsupported")
        .otherwise("bound")
    )
    return joined.select(
        "table_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        "header_name",
        F.col("c_column").alias("column_name"),
        F.col("c_type").alias("data_type"),
        status.alias("status"),
    )


@dataclass(frozen=True)
class Binding:
    """How one CSV table's header maps onto its target."""

    table_name: str
    header: tuple[str | None, ...]
    columns: tuple[ColumnSpec | None, ...]
    statuses: tuple[str, ...]

    @property
    def binds(self) -> bool:
        return bool(self.statuses) and all(s == "bound" for s in self.statuses)

    @property
    def error(self) -> str | None:
        for s in self.statuses:
            if s != "bound":
                return s
        return None if self.statuses else "no_header"

    @property
    def width(self) -> int:
        return len(self.header)


def bind(table_name: str, header: list[str | None] | None, spec: TableSpec | None) -> Binding:
    """Bind one parsed header to a target specification, as :func:`bind_header` does."""
    names = list(header or [])
    columns: list[ColumnSpec | None] = []
    statuses: list[str] = []
    seen: set[str] = set()
    for h in names:
        c = spec.column(h) if (spec is not None and h is not None) else None
        if spec is None:
            status = "no_table"
        elif c is None:
            status = "unknown"
        elif c.column_name in seen:
            status = "repeated"
        elif not c.supported:
            status = "unsupported"
        else:
            status = "bound"
        if c is not None:
            seen.add(c.column_name)
        columns.append(c if status == "bound" else None)
        statuses.append(status)
    return Binding(table_name, tuple(names), tuple(columns), tuple(statuses))


def collect_bindings(lines: DataFrame, specs: dict[str, TableSpec], root: str = DEFAULT_ROOT) -> dict[str, Binding]:
    """Bindings of every CSV table, keyed by table name.

    Only the headers (one small row per table) reach the driver.
    """
    rows = headers(lines, root).collect()
    return {
        r["table_name"]: bind(r["table_name"], None if r["header_malformed"] else r["header"], specs.get(r["table_name"]))
        for r in sorted(rows, key=lambda r: r["table_name"])
    }


def discover_load_set(lines: DataFrame, bindings: dict[str, Binding], has_target: set[str], root: str = DEFAULT_ROOT) -> DataFrame:
    """Route every file to its target table and say whether it can load.

    One row per file: file_path, table_name, is_csv, has_target, binds,
    data_lines (non-empty lines after line 1) and arrived_at.
    """
    name = csv_table_name(F.col("file_path"), root)
    binds_map = {n: b.binds for n, b in bindings.items()}
    bind_col = F.create_map(*[x for n, v in sorted(binds_map.items()) for x in (F.lit(n), F.lit(v))]) if binds_map else None
    targets = sorted(has_target)
    per_file = (
        lines.select(
            "file_path",
            "arrived_at",
            "line_no",
            (clean_line(F.col("raw")) != "").alias("filled"),
        )
        .groupBy("file_path")
        .agg(
            F.min("arrived_at").alias("arrived_at"),
            F.count(F.when((F.col("line_no") > 1) & F.col("filled"), True)).alias("data_lines"),
        )
    )
    is_csv = name.isNotNull()
    return per_file.select(
        "file_path",
        name.alias("table_name"),
        is_csv.alias("is_csv"),
        (is_csv & F.upper(name).isin(*[t.upper() for t in targets])).alias("has_target") if targets else F.lit(False).alias("has_target"),
        F.when(is_csv, bind_col[name] if bind_col is not None else F.lit(None).cast("boolean")).alias("binds"),
        F.col("data_lines").cast("bigint").alias("data_lines"),
        "arrived_at",
    )


def rechunk_csv(lines: DataFrame, n: int = 4, root: str = DEFAULT_ROOT) -> DataFrame:
    """Each CSV file's data lines (empty ones included) cut into ``n`` chunks.

    Line numbers are consecutive within a file, so ``(line_no - 2) % n`` gives
    chunks that differ by at most one line, with no shuffle or sort.
    Columns: file_path, chunk, raw.
    """
    return lines.where(csv_table_name(F.col("file_path"), root).isNotNull() & (F.col("line_no") > 1)).select(
        "file_path",
        F.pmod(F.col("line_no") - 2, F.lit(n)).cast("int").alias("chunk"),
        "raw",
    )


def write_chunks(chunks: DataFrame, out_dir: str) -> None:
    """Write one headerless text file per (file, chunk).

    The folder ``source=<file_path>`` has the path's special characters escaped, so
    that different files never share one and reading gives the path back.
    """
    keyed = chunks.select(F.col("file_path").alias("source"), "chunk", F.col("raw").alias("value"))
    keyed.repartition("source", "chunk").write.mode("overwrite").partitionBy("source", "chunk").text(out_dir)
