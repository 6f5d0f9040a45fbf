"""Target table specifications.

The target owns the schema: a load never infers types from data.  The catalog
(one row per target column, in the shape of a relational database's column
dictionary) is turned into typed column specifications by a Spark query,
:func:`resolve_table_specs`; :func:`collect_specs` then brings that small
result to the driver, where it shapes the per-table load plans.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayload.functions.convert import DATE_STAGING_BYTES, LOB_STAGING_BYTES

# Catalog types the loader knows how to stage.
SUPPORTED_TYPES = ("VARCHAR2", "CHAR", "NUMBER", "CLOB", "BLOB", "DATE")


@dataclass(frozen=True)
class ColumnSpec:
    table_name: str
    column_name: str
    position: int
    data_type: str
    spark_type: str | None
    byte_width: int | None
    pad: bool
    default_text: str | None
    nullable: bool
    supported: bool
    precision: int | None = None
    scale: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...] = field(default_factory=tuple)

    def column(self, name: str) -> ColumnSpec | None:
        low = name.lower()
        for c in self.columns:
            if c.column_name == low:
                return c
        return None

    @property
    def names(self) -> list[str]:
        return [c.column_name for c in self.columns]


def _spark_type(data_type: F.Column, precision: F.Column, scale: F.Column) -> F.Column:
    number = (
        F.when(precision.isNull(), F.lit("bigint"))
        .when((F.coalesce(scale, F.lit(0)) == 0) & (precision <= 9), F.lit("int"))
        .otherwise(F.format_string("decimal(%d,%d)", precision, F.coalesce(scale, F.lit(0))))
    )
    return (
        F.when(data_type.isin("VARCHAR2", "CHAR", "CLOB"), F.lit("string"))
        .when(data_type == "BLOB", F.lit("binary"))
        .when(data_type == "DATE", F.lit("timestamp_ntz"))
        .when(data_type == "NUMBER", number)
    )


def resolve_table_specs(table_columns: DataFrame) -> DataFrame:
    """One typed specification per catalog column.

    Columns: table_name, column_name, position, spark_type, byte_width, pad,
    default_text, nullable, supported (plus data_type, data_precision and
    data_scale for the converters).
    """
    dt = F.col("data_type")
    width = (
        F.when(dt.isin("VARCHAR2", "CHAR"), F.col("data_length"))
        .when(dt.isin("CLOB", "BLOB"), F.lit(LOB_STAGING_BYTES))
        .when(dt == "DATE", F.lit(DATE_STAGING_BYTES))
    )
    return table_columns.dropDuplicates(["table_name", "column_name"]).select(
        F.lower("table_name").alias("table_name"),
        F.lower("column_name").alias("column_name"),
        F.col("column_id").cast("int").alias("position"),
        _spark_type(dt, F.col("data_precision"), F.col("data_scale")).alias("spark_type"),
        width.cast("int").alias("byte_width"),
        (dt == "CHAR").alias("pad"),
        F.col("data_default").alias("default_text"),
        (F.col("nullable") == "Y").alias("nullable"),
        dt.isin(*SUPPORTED_TYPES).alias("supported"),
        dt.alias("data_type"),
        F.col("data_precision").cast("int").alias("data_precision"),
        F.col("data_scale").cast("int").alias("data_scale"),
    )


def collect_specs(table_columns: DataFrame) -> dict[str, TableSpec]:
    """Catalog as :class:`TableSpec` objects keyed by lower-case table name.

    The catalog holds one row per target column, so it is small enough to
    bring to the driver whatever the size of the data being loaded.
    """
    rows = resolve_table_specs(table_columns).orderBy("table_name", "position").collect()
    grouped: dict[str, list[ColumnSpec]] = {}
    for r in rows:
        grouped.setdefault(r["table_name"], []).append(
            ColumnSpec(
                table_name=r["table_name"],
                column_name=r["column_name"],
                position=r["position"],
                data_type=r["data_type"],
                spark_type=r["spark_type"],
                byte_width=r["byte_width"],
                pad=bool(r["pad"]),
                default_text=r["default_text"],
                nullable=bool(r["nullable"]),
                supported=bool(r["supported"]),
                precision=r["data_precision"],
                scale=r["data_scale"],
            )
        )
    return {name: TableSpec(name, tuple(cols)) for name, cols in grouped.items()}


def spec_from_schema(name: str, schema) -> TableSpec:
    """A specification for a target described only by a Spark schema.

    Strings become unbounded text columns, integral and decimal types exact
    numbers, doubles and floats approximate numbers read as the nearest
    double, timestamps and dates zone-free date columns, and binary columns
    hexadecimal large binaries of any length.  Used for targets that have no
    catalog rows.
    """
    from pyspark.sql import types as T

    cols = []
    for i, f in enumerate(schema.fields, start=1):
        t = f.dataType
        precision = scale = None
        width = None
        if isinstance(t, T.StringType):
            kind = "VARCHAR2"
        elif isinstance(t, T.DecimalType):
            kind, precision, scale = "NUMBER", t.precision, t.scale
        elif isinstance(t, (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType)):
            kind = "NUMBER"
        elif isinstance(t, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            kind, width = "DATE", DATE_STAGING_BYTES
        elif isinstance(t, T.BinaryType):
            kind = "BLOB"
        else:
            raise ValueError(f"column {name}.{f.name} has unsupported type {t.simpleString()}")
        cols.append(
            ColumnSpec(
                table_name=name,
                column_name=f.name.lower(),
                position=i,
                data_type=kind,
                spark_type=t.simpleString(),
                byte_width=width,
                pad=False,
                default_text=None,
                nullable=f.nullable,
                supported=True,
                precision=precision,
                scale=scale,
            )
        )
    return TableSpec(name, tuple(cols))
