"""Staging: typed views of CSV tables, reject reasons and widened rows.

For one bound table, :func:`stage` turns each data line into the header's
columns, converted to the target types, plus the line's first failure:

1. ``malformed_record`` (the line breaks the record format);
2. column by column in header order, the staging reasons ``bad_number`` and
   ``too_long``;
3. column by column in header order, the conversion reasons
   ``numeric_overflow``, ``bad_hex`` and ``bad_date``.

Each line gets at most one reason, so ``read = accepted + rejected`` holds.
The whole computation is one narrow projection per table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayload.functions.convert import (
    DATE_STAGING_BYTES,
    DEFAULT_DATE_MASK,
    LOB_STAGING_BYTES,
    byte_length,
    is_hex_text,
    is_number_text,
    pad_char,
    parse_date,
    rounded_integer,
    to_exact_number,
)
from quayload.functions.record import fit_fields
from quayload.operators.scan import DEFAULT_ROOT, Binding, csv_files_of, records
from quayload.spec import ColumnSpec

STAGING_REASONS = ("malformed_record", "bad_number", "too_long")
CONVERSION_REASONS = ("numeric_overflow", "bad_hex", "bad_date")

_REJECT = "struct<column_name:string,reason:string>"


@dataclass(frozen=True)
class FieldCheck:
    """Conversion of one field: its value and its two failure tiers."""

    value: Column
    staging: Column
    conversion: Column


def _inline(expr: Column) -> Column:
    return expr


def convert_field(
    f: Column,
    c: ColumnSpec,
    date_mask: str = DEFAULT_DATE_MASK,
    lob_bytes: int | None = LOB_STAGING_BYTES,
    memo: Callable[[Column], Column] | None = None,
) -> FieldCheck:
    """Value and failure reasons of field text ``f`` for target column ``c``.

    The value and both checks read the same casts and pattern matches.
    ``memo`` receives each of those and returns the column to use in their
    place, so a caller can compute them once as columns of their own
    (see :func:`stage`); without it they are written inline.
    """
    memo = memo or _inline
    none = F.lit(None).cast("string")
    present = f.isNotNull()
    nbytes = byte_length(f)
    if c.data_type == "NUMBER" and c.spark_type in ("double", "float"):
        good_syntax = memo(is_number_text(f))
        approx = memo(F.trim(f).try_cast("double"))
        finite = approx.isNotNull() & ~F.abs(approx).eqNullSafe(F.lit(float("inf")))
        return FieldCheck(
            value=F.when(finite, approx).cast(c.spark_type),
            staging=F.when(present & ~good_syntax, F.lit("bad_number")),
            conversion=F.when(present & good_syntax & ~finite, F.lit("numeric_overflow")),
        )
    if c.data_type == "NUMBER":
        exact = to_exact_number(f, c.precision, c.scale)
        # Whole-number types have ranges of their own, which no precision states.
        exact = memo(exact.try_cast(c.spark_type) if c.spark_type in ("int", "smallint", "tinyint") else exact)
        good_syntax = memo(is_number_text(f))
        return FieldCheck(
            value=exact.cast(c.spark_type or "decimal(38,0)"),
            staging=F.when(present & ~good_syntax, F.lit("bad_number")),
            conversion=F.when(present & good_syntax & exact.isNull(), F.lit("numeric_overflow")),
        )
    if c.data_type in ("VARCHAR2", "CHAR"):
        if c.byte_width is None:
            return FieldCheck(f, none, none)
        too_long = nbytes > F.lit(int(c.byte_width))
        value = pad_char(f, int(c.byte_width)) if c.pad else f
        return FieldCheck(F.when(~too_long, value), F.when(too_long, F.lit("too_long")), none)
    if c.data_type in ("CLOB", "BLOB"):
        # Columns without a staging width take large objects of any length.
        capped = lob_bytes is not None and c.byte_width is not None
        too_long = (nbytes > F.lit(int(lob_bytes))) if capped else F.lit(False)
        if c.data_type == "CLOB":
            return FieldCheck(F.when(~too_long, f), F.when(too_long, F.lit("too_long")), none)
        hex_ok = memo(is_hex_text(f))
        return FieldCheck(
            F.when(~too_long & hex_ok, F.unhex(f)),
            F.when(too_long, F.lit("too_long")),
            F.when(present & ~hex_ok, F.lit("bad_hex")),
        )
    if c.data_type == "DATE":
        too_long = nbytes > F.lit(DATE_STAGING_BYTES)
        ts = memo(parse_date(f, date_mask))
        return FieldCheck(
            F.when(~too_long, ts),
            F.when(too_long, F.lit("too_long")),
            F.when(present & ts.isNull(), F.lit("bad_date")),
        )
    raise ValueError(f"column {c.table_name}.{c.column_name} has unsupported type {c.data_type}")


def table_records(lines: DataFrame, binding: Binding, root: str = DEFAULT_ROOT) -> DataFrame:
    """Data lines of one table with ``fields`` fitted to its header."""
    return (
        records(lines.where(csv_files_of(binding.table_name, root)), root)
        .where((F.col("table_name") == binding.table_name) & ~F.col("is_header"))
        .select(
            "file_path",
            "line_no",
            "table_name",
            "raw",
            "arrived_at",
            "malformed",
            F.when(~F.col("malformed"), fit_fields(F.col("all_fields"), binding.width)).alias("fields"),
        )
    )


@lru_cache(maxsize=128)
def _conversions(context: SparkContext, binding: Binding, date_mask: str, lob_bytes: int | None) -> tuple[list[Column], list[Column], Column, Column]:
    """Shared expressions, converted columns, and the first staging and conversion failure of a table's lines.

    Building these hundreds of expressions takes over a second for a wide table,
    so they are kept for later files of the table.  They belong to ``context``.
    """
    # Casts and pattern matches that a value and its checks share become
    # columns of a first projection, computed once per field.
    shared: list[Column] = []

    def memo(expr: Column) -> Column:
        name = f"_shared{len(shared)}"
        shared.append(expr.alias(name))
        return F.col(name)

    checks: list[tuple[ColumnSpec, FieldCheck]] = []
    for i, c in enumerate(binding.columns):
        checks.append((c, convert_field(F.col("fields")[i], c, date_mask, lob_bytes, memo)))

    def tagged(c: ColumnSpec, reason: Column) -> Column:
        return F.when(reason.isNotNull(), F.struct(F.lit(c.column_name).alias("column_name"), reason.alias("reason")))

    staging = [F.when(F.col("malformed"), F.struct(F.lit(None).cast("string").alias("column_name"), F.lit("malformed_record").alias("reason")))]
    staging += [tagged(c, k.staging) for c, k in checks]
    conversion = [tagged(c, k.conversion) for c, k in checks]
    values = [F.when(~F.col("malformed"), k.value).alias(c.column_name) for c, k in checks]
    return shared, values, F.coalesce(*staging).cast(_REJECT), F.coalesce(*conversion).cast(_REJECT) if conversion else F.lit(None).cast(_REJECT)


def stage(
    lines: DataFrame, binding: Binding, date_mask: str = DEFAULT_DATE_MASK, root: str = DEFAULT_ROOT, lob_bytes: int | None = LOB_STAGING_BYTES
) -> DataFrame:
    """Converted columns and the first failure of every data line of a bound table.

    Columns: file_path, line_no, table_name, raw, arrived_at, malformed,
    fields, one converted column per header column (target type, lower-case
    name), ``reject`` (struct of column_name and reason, NULL when accepted)
    and ``tier`` (``staging``, ``conversion`` or NULL).  Without ``lob_bytes``, large
    texts and binaries may have any length.
    """
    if not binding.binds:
        raise ValueError(f"table {binding.table_name} does not bind: {binding.error}")
    shared, values, stage_reason, conv_reason = _conversions(lines.sparkSession.sparkContext, binding, date_mask, lob_bytes)
    base = table_records(lines, binding, root)
    base = base.select("*", *shared)
    out = base.select("*", *values, stage_reason.alias("_stage"), conv_reason.alias("_conv")).drop(*[f"_shared{i}" for i in range(len(shared))])
    tier = F.when(F.col("_stage").isNotNull(), F.lit("staging")).when(F.col("_conv").isNotNull(), F.lit("conversion"))
    # A filter on the outcome would be moved before the checks with a copy of them all,
    # parsing the line anew for every field.  It stays behind a generator, here of one row.
    return out.select(
        *[x for x in out.columns if x not in ("_stage", "_conv")],
        F.inline(F.array(F.struct(F.coalesce("_stage", "_conv").alias("reject"), tier.alias("tier")))),
    )


def salvaged_fields(staged: DataFrame, binding: Binding, date_mask: str = DEFAULT_DATE_MASK, lob_bytes: int | None = LOB_STAGING_BYTES) -> DataFrame:
    """Rejected lines with only their unreadable fields blanked, so that they load.

    Every field is checked against all staging and conversion rules, not just up
    to the line's first failure.  Adds ``blanked``, the failing columns in header
    order, and sets their entries of ``fields`` to NULL.  Malformed lines have no
    fields to keep: both are NULL.
    """
    bad = []
    for i, c in enumerate(binding.columns):
        check = convert_field(F.col("fields")[i], c, date_mask, lob_bytes)
        bad.append(F.coalesce(check.staging, check.conversion).isNotNull())
    # The checks run once, as a column of their own.
    checked = staged.where(F.col("reject").isNotNull()).select("*", F.array(*bad).alias("_bad"))
    names = F.array(*[F.when(F.col("_bad")[i], F.lit(c.column_name)) for i, c in enumerate(binding.columns)])
    kept = F.transform("fields", lambda f, i: F.when(~F.get(F.col("_bad"), i), f))
    sound = ~F.col("malformed")
    return checked.withColumns({"blanked": F.when(sound, F.array_compact(names)), "fields": F.when(sound, kept)}).drop("_bad")


def field_values(lines: DataFrame, bindings: dict[str, Binding], data_types: tuple[str, ...], build, root: str = DEFAULT_ROOT, date_mask: str = DEFAULT_DATE_MASK) -> DataFrame | None:
    """One row per non-NULL field of the chosen column types on well-formed lines.

    ``build(field, spec, check)`` returns the per-field output columns.  Each
    table is one narrow pass whose fields are turned into rows with
    ``inline``; the tables are then unioned.
    """
    parts: list[DataFrame] = []
    for name in sorted(bindings):
        b = bindings[name]
        if not b.binds:
            continue
        items = []
        for i, c in enumerate(b.columns):
            if c.data_type in data_types:
                f = F.col("fields")[i]
                cols = build(f, c, convert_field(f, c, date_mask))
                items.append(F.when(f.isNotNull(), F.struct(F.lit(c.column_name).alias("column_name"), *cols)))
        if not items:
            continue
        rows = table_records(lines, b, root).where(~F.col("malformed"))
        parts.append(
            rows.select("file_path", "line_no", F.inline(F.filter(F.array(*items), lambda x: x.isNotNull())))
        )
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stage_typed(lines: DataFrame, binding: Binding, root: str = DEFAULT_ROOT) -> DataFrame:
    """Typed staging relation of one table: numbers typed, the rest as text.

    Keeps well-formed lines that pass the staging checks.  Numbers are rounded
    half away from zero to their column's scale with no check of its precision;
    dates, large text and binaries stay as the parsed text.
    """
    staged = stage(lines, binding, root=root)
    keep = staged.where(F.col("tier").isNull() | (F.col("tier") == "conversion"))
    cols = []
    for i, c in enumerate(binding.columns):
        f = F.col("fields")[i]
        if c.data_type == "NUMBER" and c.scale:
            cols.append(to_exact_number(f, 38, c.scale).alias(c.column_name))
        elif c.data_type == "NUMBER":
            cols.append(rounded_integer(f).try_cast(c.spark_type if c.spark_type in ("int", "bigint") else "bigint").alias(c.column_name))
        else:
            cols.append(f.alias(c.column_name))
    return keep.select("file_path", "line_no", *cols)


def default_value(c: ColumnSpec | None, spark_type: str) -> Column:
    """A column's declared default converted to ``spark_type``, else NULL."""
    if c is None or c.default_text is None:
        return F.lit(None).cast(spark_type)
    return F.expr(c.default_text).try_cast(spark_type)


def widen(accepted: DataFrame, binding: Binding, target_schema: StructType, specs_by_name: dict[str, ColumnSpec], keep: tuple[str, ...] = ()) -> DataFrame:
    """Widen accepted rows to the full target row.

    Header columns keep their converted value (a NULL field stays NULL);
    other columns take their default, or NULL when there is none.
    """
    in_header = {c.column_name for c in binding.columns if c is not None}
    cols = [F.col(k) for k in keep]
    for fld in target_schema.fields:
        t = fld.dataType.simpleString()
        if fld.name in in_header:
            cols.append(F.col(fld.name).cast(t).alias(fld.name))
        else:
            cols.append(default_value(specs_by_name.get(fld.name), t).alias(fld.name))
    return accepted.select(*cols)


def spec_schema(columns: tuple[ColumnSpec, ...]) -> StructType:
    """Target schema from catalog specifications, for targets with no table yet."""
    from pyspark.sql.types import StructField, _parse_datatype_string

    fields = []
    for c in columns:
        t = c.spark_type or ("timestamp_ntz" if c.data_type.startswith("TIMESTAMP") else "string")
        fields.append(StructField(c.column_name, _parse_datatype_string(t), True))
    return StructType(fields)
