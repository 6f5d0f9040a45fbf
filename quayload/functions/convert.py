"""Column expressions that turn field text into target values.

Each converter returns native Spark expressions only.  The checks split into
two tiers, as the loader applies them:

* staging checks (``bad_number``, ``too_long``) quarantine the record;
* conversion checks (``numeric_overflow``, ``bad_hex``, ``bad_date``) either
  quarantine the record or fail the whole table (strict loads).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Staging cap for large text and binary fields, in bytes.
LOB_STAGING_BYTES = 4000
# Staging width of a date field, in bytes.
DATE_STAGING_BYTES = 32

# Number text: optional sign, digits with at most one decimal point and at
# least one digit, then an optional exponent.
NUMBER_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

HEX_PATTERN = r"^[0-9a-fA-F]+\z"

DEFAULT_DATE_MASK = "YYYY-MM-DD HH24:MI:SS"

_LONG_MIN = -(2**63)
_LONG_MAX = 2**63 - 1


def byte_length(text: Column) -> Column:
    """UTF-8 length of the text in bytes."""
    return F.octet_length(text)


# ---------------------------------------------------------------- numbers

def number_text(text: Column) -> Column:
    """The field with surrounding spaces removed."""
    return F.trim(text)


def is_number_text(text: Column) -> Column:
    return number_text(text).rlike(NUMBER_PATTERN)


def to_exact_number(text: Column, precision: int | None, scale: int | None) -> Column:
    """Exact value rounded half away from zero to ``scale``; NULL on overflow.

    With a precision ``p`` the value must stay below ``10 ** (p - scale)``; with
    none it must fit a 64-bit integer.  The text goes straight to a decimal,
    never through binary floating point.
    """
    s = 0 if scale is None else int(scale)
    t = number_text(text)
    if precision is not None:
        return t.try_cast(f"decimal({int(precision)},{s})")
    whole = t.try_cast(f"decimal(38,{s})")
    return F.when(whole.between(F.lit(_LONG_MIN), F.lit(_LONG_MAX)), whole)


def rounded_integer(text: Column) -> Column:
    """Number text rounded half away from zero to a whole number (decimal(38,0))."""
    return number_text(text).try_cast("decimal(38,0)")


# ---------------------------------------------------------------- text

def pad_char(text: Column, width: int) -> Column:
    """Blank-pad to ``width`` bytes, the way a fixed-width column stores text."""
    return F.concat(text, F.repeat(F.lit(" "), F.greatest(F.lit(0), F.lit(width) - byte_length(text))))


# ---------------------------------------------------------------- binary

def is_hex_text(text: Column) -> Column:
    return text.rlike(HEX_PATTERN)


def hex_to_binary(text: Column) -> Column:
    """Hex digits of either case to bytes; an odd count reads a leading 0."""
    return F.when(is_hex_text(text), F.unhex(text))


# ---------------------------------------------------------------- dates

_MONTHS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")
_HOUR_12 = ("hour12", r"(0?[1-9]|1[0-2])")
_HALF_DAY = ("half", r"((?i:AM|PM))")
# A token that begins like another one stands before it.
_MASK_TOKENS = {
    "YYYY": ("year", r"([0-9]{4})"),
    "HH24": ("hour", r"([0-9]{1,2})"),
    "HH12": _HOUR_12,
    "HH": _HOUR_12,
    "MON": ("month_name", f"((?i:{'|'.join(_MONTHS)}))"),
    "MM": ("month", r"([0-9]{1,2})"),
    "DD": ("day", r"([0-9]{1,2})"),
    "MI": ("minute", r"([0-9]{1,2})"),
    "SS": ("second", r"([0-9]{1,2})"),
    "AM": _HALF_DAY,
    "PM": _HALF_DAY,
}
_TIME_PARTS = ("hour", "hour12", "minute", "second", "half")


def mask_pattern(mask: str = DEFAULT_DATE_MASK) -> tuple[str, list[str]]:
    """Translate a date mask into a regular expression and its groups' names.

    Supported tokens are ``YYYY``, ``MM``, ``MON`` (English, any case), ``DD``,
    ``HH24``, ``HH12`` or ``HH``, ``MI``, ``SS`` and ``AM`` or ``PM`` (either
    stands for both); other characters stand for themselves.  The time of day,
    from the first time token on, is optional, so a date alone means midnight.
    Two-digit years, other tokens and repeated parts are refused.
    """
    pieces: list[tuple[str, str | None]] = []
    i = 0
    names: list[str] = []
    while i < len(mask):
        for token, (name, group) in _MASK_TOKENS.items():
            if mask.startswith(token, i):
                pieces.append((group, name))
                names.append(name)
                i += len(token)
                break
        else:
            ch = mask[i]
            if ch.isalpha():
                raise ValueError(f"unsupported date mask token at {mask[i:]!r}")
            pieces.append((re.escape(ch), None))
            i += 1
    parts = [{"month_name": "month", "hour12": "hour"}.get(n, n) for n in names]
    if not {"year", "month", "day"} <= set(parts) or len(parts) > len(set(parts)):
        raise ValueError(f"date mask {mask!r} must hold YYYY, MM or MON, and DD, and no part twice")
    if "half" in names and "hour12" not in names:
        raise ValueError(f"date mask {mask!r} has AM or PM without a 12-hour HH12")
    first_time = next((k for k, (_, n) in enumerate(pieces) if n in _TIME_PARTS), None)
    if first_time is None:
        return "^" + "".join(p for p, _ in pieces) + r"\z", names
    start = first_time
    while start > 0 and pieces[start - 1][1] is None:
        start -= 1
    date_part = "".join(p for p, _ in pieces[:start])
    time_part = "".join(p for p, _ in pieces[start:])
    return "^" + date_part + "(?:" + time_part + r")?\z", names


def parse_date(text: Column, mask: str = DEFAULT_DATE_MASK) -> Column:
    """Wall-clock ``timestamp_ntz`` for text the mask accepts, else NULL.

    The result is built from its parts, so no session time zone can shift it;
    impossible calendar days and out-of-range times give NULL.
    """
    pattern, names = mask_pattern(mask)
    t = F.trim(text)
    # One match gives all parts; those of a missing time of day are empty.
    groups = F.split(F.regexp_replace(t, pattern, "/".join(f"${i}" for i in range(1, len(names) + 1))), "/")

    def part(name: str) -> Column:
        if name not in names:
            return F.lit(0)
        return F.coalesce(F.get(groups, names.index(name)).try_cast("int"), F.lit(0))

    y, month, hour, sec = part("year"), part("month"), part("hour"), part("second")
    if "month_name" in names:
        name = F.upper(F.get(groups, names.index("month_name")))
        month = F.array_position(F.lit(list(_MONTHS)), name).cast("int")
    if "hour12" in names:
        hour = part("hour12") % 12
        if "half" in names:
            hour += F.when(F.upper(F.get(groups, names.index("half"))) == "PM", 12).otherwise(0)
    ts = F.try_make_timestamp_ntz(y, month, part("day"), hour, part("minute"), sec)
    # make_timestamp carries a second of 60 into the next minute; the mask does not.
    return F.when(t.rlike(pattern) & (y >= 1) & (sec < 60), ts)
