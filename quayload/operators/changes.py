"""Field-by-field differences between records and the rows they would replace."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def readable(value: Column, data_type: T.DataType) -> Column:
    """A value as text for people: plain digits, times with microseconds, binary as hexadecimal."""
    if isinstance(data_type, T.BinaryType):
        return F.hex(value)
    text = value.cast("string")
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        # The cast drops trailing zeros of the fraction, and the whole fraction if it is zero.
        return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))
    return text


def field_changes(rows: DataFrame, key: str, columns: list[str], old: str = "_old") -> DataFrame:
    """One row per column in which a row differs from the struct ``old``.

    Values compare by value and text exactly; NULL equals only NULL.  Columns: the
    key, ``column_name``, ``old_value`` and ``new_value`` as :func:`readable` text.
    """
    found = []
    for c in columns:
        kind, before = rows.schema[c].dataType, F.col(f"{old}.{c}")
        change = F.struct(F.lit(c).alias("column_name"), readable(before, kind).alias("old_value"), readable(F.col(c), kind).alias("new_value"))
        found.append(F.when(~F.col(c).eqNullSafe(before), change))
    return rows.select(key, F.inline(F.array_compact(F.array(*found))))
