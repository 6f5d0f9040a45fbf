"""Conversions and their two error tiers."""

from decimal import Decimal
from datetime import datetime

import pytest
from load_lines import lines_frame
from pyspark.sql import functions as F

from quayload.functions.convert import mask_pattern, parse_date
from quayload.operators.scan import bind
from quayload.operators.stage import stage
from quayload.spec import ColumnSpec, TableSpec


def _col(name, pos, kind, spark_type, width=None, pad=False, precision=None, scale=None, default=None):
    return ColumnSpec("t", name, pos, kind, spark_type, width, pad, default, True, True, precision, scale)


SPEC = TableSpec(
    "t",
    (
        _col("id", 1, "NUMBER", "bigint"),
        _col("qty", 2, "NUMBER", "int", precision=9, scale=0),
        _col("amount", 3, "NUMBER", "decimal(5,2)", precision=5, scale=2),
        _col("name", 4, "VARCHAR2", "string", width=5),
        _col("code", 5, "CHAR", "string", width=3, pad=True),
        _col("body", 6, "CLOB", "string", width=4000),
        _col("payload", 7, "BLOB", "binary", width=4000),
        _col("created", 8, "DATE", "timestamp_ntz", width=32),
    ),
)
HEADER = "id,qty,amount,name,code,body,payload,created"


def _stage(spark, field: str, value: str):
    # Made-up rows: every field valid except the one under test.
    base = {"id": "1", "qty": "1", "amount": "1", "name": "n", "code": "c", "body": "b", "payload": "00", "created": "2016-01-02"}
    base[field] = value
    line = ",".join(base[c] for c in HEADER.split(","))
    lines = lines_frame(spark, {"load/t.csv/p": [HEADER, line]})
    b = bind("t", HEADER.split(","), SPEC)
    return stage(lines, b).collect()[0]


@pytest.mark.parametrize(
    "field,text,value",
    [
        ("qty", "1.5", 2),
        ("qty", "-2.5", -3),
        ("qty", "1e3", 1000),
        ("amount", "1.005", Decimal("1.01")),
        ("name", "abcde", "abcde"),
        ("code", "a", "a  "),
        ("body", "x" * 4000, "x" * 4000),
        ("payload", "4869", b"Hi"),
        ("payload", "ABC", bytes([0x0A, 0xBC])),
        ("created", "2016-1-2 3:4:5", datetime(2016, 1, 2, 3, 4, 5)),
        ("created", "2016-01-02", datetime(2016, 1, 2)),
        ("created", "2016-03-13 02:30:00", datetime(2016, 3, 13, 2, 30)),
    ],
)
def test_good_values(spark, field, text, value):
    row = _stage(spark, field, text)
    assert row["reject"] is None
    got = row[field]
    assert (bytes(got) if isinstance(got, (bytearray, memoryview)) else got) == value


@pytest.mark.parametrize(
    "field,text,reason,tier",
    [
        ("amount", "n/a", "bad_number", "staging"),
        ("amount", "NaN", "bad_number", "staging"),
        ("amount", "'1,000'", "bad_number", "staging"),
        ("amount", "999.995", "numeric_overflow", "conversion"),
        ("name", "abcdef", "too_long", "staging"),
        ("name", "ééé", "too_long", "staging"),
        ("body", "x" * 4001, "too_long", "staging"),
        ("payload", "zz", "bad_hex", "conversion"),
        ("created", "2016-02-30 00:00:00", "bad_date", "conversion"),
        ("created", "0000-00-00 00:00:00", "bad_date", "conversion"),
        ("created", "2016-01-02 03:04:05.123", "bad_date", "conversion"),
        # Line terminators that aren't line ends of the file belong to the field.
        ("created", "2016-01-02 03:04:05\u0085", "bad_date", "conversion"),
        ("payload", "0A\u0085", "bad_hex", "conversion"),
        ("qty", "12\r", "bad_number", "staging"),
        ("qty", "12\u2028", "bad_number", "staging"),
        ("created", "2016-01-02 03:04:05." + "1" * 13, "too_long", "staging"),
    ],
)
def test_rejects(spark, field, text, reason, tier):
    row = _stage(spark, field, text)
    assert row["reject"]["reason"] == reason and row["tier"] == tier
    if reason != "malformed_record":
        assert row["reject"]["column_name"] == field


def test_dates_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert _stage(spark, "created", "2016-03-13 02:30:00")["created"] == datetime(2016, 3, 13, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_staging_reason_wins_over_conversion(spark):
    # A bad date in an earlier column and a bad number in a later one:
    # staging reasons are checked first.
    lines = lines_frame(spark, {"load/t.csv/p": ["created,amount", "2016-02-30,n/a"]})
    b = bind("t", ["created", "amount"], SPEC)
    row = stage(lines, b).collect()[0]
    assert (row["reject"]["column_name"], row["reject"]["reason"]) == ("amount", "bad_number")


@pytest.mark.parametrize(
    "mask,text,expected",
    [
        ("DD-MON-YYYY", "07-mar-2021", "2021-03-07 00:00:00"),
        ("DD-MON-YYYY HH24:MI", "31-Dec-1999 23:59", "1999-12-31 23:59:00"),
        ("DD-MON-YYYY", "07-mrz-2021", None),
        ("MM/DD/YYYY HH12:MI:SS AM", "3/7/2021 12:05:09 am", "2021-03-07 00:05:09"),
        ("MM/DD/YYYY HH:MI PM", "3/7/2021 12:05 PM", "2021-03-07 12:05:00"),
        ("MM/DD/YYYY HH:MI PM", "3/7/2021 1:05 PM", "2021-03-07 13:05:00"),
        ("MM/DD/YYYY HH:MI PM", "3/7/2021 13:05 PM", None),
        ("MM/DD/YYYY HH:MI PM", "3/7/2021", "2021-03-07 00:00:00"),
        ("YYYYMMDD", "20210307", "2021-03-07 00:00:00"),
        ("YYYYMMDD", "20210230", None),
    ],
)
def test_date_masks(spark, mask, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(parse_date(F.col("t"), mask).cast("string")).first()
    assert row[0] == expected


@pytest.mark.parametrize("mask", ["DD-MONTH-YYYY", "DD-MM-YY", "MM-MON-DD-YYYY", "YYYY-MM-DD HH24:MI AM", "YYYY-MM"])
def test_masks_that_are_refused(mask):
    with pytest.raises(ValueError):
        mask_pattern(mask)
