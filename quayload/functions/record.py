"""Column expressions for the loader's record format.

A record is one line of fields separated by commas.  A field is either

* quoted: optional spaces or tabs, a single quote, text in which two quotes
  stand for one quote, a closing quote, optional spaces or tabs; or
* bare: it does not start with a quote, holds no comma, and is trimmed of
  spaces and tabs.

An empty field, quoted or not, is NULL.  The texts ``NULL`` and ``\\N`` are
ordinary values, and so are double quotes and backslashes.  A line that does
not match the pattern (an unclosed quote, text after a closing quote) is
malformed.  Patterns end in ``\\z``, since ``$`` would also match before a last
line terminator and let it pass.

Everything here is a native Spark expression (Java regular expressions and
higher-order functions), so parsing runs inside the scan stage with no Python
on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field, quoted or bare.  Possessive quantifiers keep long fields linear.
FIELD_PATTERN = r"[ \t]*+'(?:[^']++|'')*+'[ \t]*+|[ \t]*+(?!')[^,]*+"

# A whole record: fields joined by commas, nothing else.
RECORD_PATTERN = "^(?:" + FIELD_PATTERN + ")(?:,(?:" + FIELD_PATTERN + "))*+\\z"

# Finds each field in turn: it starts the line or follows a comma, and ends at
# a comma or at the end of the line.
_FIELD_SCAN = r"(?:^|(?<=,))(" + FIELD_PATTERN + r")(?:,|\z)"

_BYTE_ORDER_MARK = "﻿"


def clean_line(raw: Column) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    no_bom = F.regexp_replace(raw, "^" + _BYTE_ORDER_MARK, "")
    return F.regexp_replace(no_bom, r"\r\z", "")


def is_record(line: Column) -> Column:
    """True when the cleaned line follows the record format."""
    return line.rlike(RECORD_PATTERN)


def _trim_blanks(text: Column) -> Column:
    return F.trim(text, F.lit(" \t"))


def _unquote(trimmed: Column) -> Column:
    """A trimmed field's value: quotes removed, ``''`` as one quote, empty as NULL."""
    body = F.substr(trimmed, F.lit(2), F.length(trimmed) - F.lit(2))
    value = F.when(trimmed.startswith("'"), F.replace(body, F.lit("''"), F.lit("'"))).otherwise(trimmed)
    return F.nullif(value, F.lit(""))


def split_fields(line: Column) -> Column:
    """All fields of a well-formed line, in order, as text (NULL for empty).

    The result is only meaningful when :func:`is_record` holds.
    """
    # Trimmed in a first pass so that the unquoting reads each trimmed field
    # instead of trimming it again for every test.
    trimmed = F.transform(F.regexp_extract_all(line, F.lit(_FIELD_SCAN), 1), _trim_blanks)
    return F.transform(trimmed, _unquote)


def count_fields(line: Column) -> Column:
    """Number of fields of a well-formed line: commas outside quotes plus one."""
    return F.size(F.regexp_extract_all(line, F.lit(_FIELD_SCAN), 1))


def fit_fields(fields: Column, width: Column | int) -> Column:
    """Pad with NULLs or cut ``fields`` to exactly ``width`` entries."""
    width_col = F.lit(width) if isinstance(width, int) else width
    padded = F.concat(fields, F.array_repeat(F.lit(None).cast("string"), width_col))
    return F.slice(padded, F.lit(1), width_col)
