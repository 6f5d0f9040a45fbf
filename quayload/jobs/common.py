"""Shared plumbing of the jobs: reading the data folder and building loaders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayload.operators.scan import collect_bindings
from quayload.plans.load import LoadInputs, Loader
from quayload.plans.state import new_work_dir
from quayload.sources.lines import spread
from quayload.spec import collect_specs

# Tables of the load directory that already exist as targets.
TARGET_TABLES = ("accounts", "bugs", "cases", "contacts", "quotes")


# Tables whose rows are parsed with regular expressions, worth spreading
# over every core even when stored as a few large files.
_PARSED = ("csv_lines",)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return spread(df) if name in _PARSED else df


def load_inputs(spark: SparkSession, data_dir: str, lines: DataFrame | None = None) -> LoadInputs:
    d = data_dir.rstrip("/")
    return LoadInputs(
        lines=lines if lines is not None else table(spark, d, "csv_lines"),
        table_columns=table(spark, d, "table_columns"),
        table_constraints=table(spark, d, "table_constraints"),
        key_sequences=table(spark, d, "key_sequences"),
        targets={t: f"{d}/{t}.parquet" for t in TARGET_TABLES},
    )


def loader(spark: SparkSession, data_dir: str, label: str, lines: DataFrame | None = None, **kw) -> Loader:
    """A loader over the data folder's lines and targets, working in a fresh folder."""
    return Loader(spark, load_inputs(spark, data_dir, lines), new_work_dir(spark, label), **kw)


def bindings(spark: SparkSession, data_dir: str, lines: DataFrame | None = None):
    """Header bindings of every CSV table of the load directory."""
    lines = lines if lines is not None else table(spark, data_dir, "csv_lines")
    return collect_bindings(lines, collect_specs(table(spark, data_dir, "table_columns")))
