"""The record format: quoting, NULLs, short and surplus rows, malformed lines."""

import pytest
from load_lines import lines_frame
from pyspark.sql import functions as F

from quayload.operators.scan import pad_missing, scan_csv

HEADER = "'id','a','b'"

# Made-up lines covering each rule of the record format.
CASES = [
    ("'1','a,b','c'", ["1", "a,b", "c"]),
    ("2,'O''Brien',c", ["2", "O'Brien", "c"]),
    ("3,'',", ["3", None, None]),
    ("4,x", ["4", "x", None]),
    ("5,x,y,z", ["5", "x", "y"]),
    ("6,'open,y", None),
    ("7,  'x' , y", ["7", "x", "y"]),
    ("8,' x ',' '", ["8", " x ", " "]),
    ('9,"a,b"', ["9", '"a', 'b"']),
    ("10,'a\\b','c\\'", ["10", "a\\b", "c\\"]),
    ("11,O'Brien,c", ["11", "O'Brien", "c"]),
    ("12,'a'b,c", None),
    ("13,NULL,\\N", ["13", "NULL", "\\N"]),
    ("14,'''','a'''", ["14", "'", "a'"]),
    ("15,'a'\u0085,c", None),
    ("16,x,'a'\u2028", None),
    ("17,x,y\r\r", ["17", "x", "y\r"]),
]


@pytest.fixture(scope="module")
def scanned(spark):
    lines = lines_frame(spark, {"load/t.csv/part-0.csv": [HEADER] + [c for c, _ in CASES]})
    return {r["line_no"]: r for r in scan_csv(lines).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_record_rules(scanned, i):
    line, expected = CASES[i]
    row = scanned[i + 2]
    if expected is None:
        assert row["malformed"] and row["fields"] is None, line
    else:
        assert not row["malformed"] and list(row["fields"]) == expected, line


def test_whole_file_rules(spark):
    # Made-up files: a byte-order mark, CRLF endings, a blank line, a data
    # line equal to the header, and a header-only file.
    files = {
        "load/t.csv/part-0.csv": ["﻿'id','a','b'\r", "1,x,y\r", "", "'id','a','b'\r"],
        "load/t.csv/part-1.csv": ["'id','a','b'"],
        "load/notes.txt": ["not data"],
    }
    rows = scan_csv(lines_frame(spark, files)).orderBy("file_path", "line_no").collect()
    assert [(r["line_no"], list(r["fields"])) for r in rows] == [(2, ["1", "x", "y"]), (4, ["id", "a", "b"])]
    assert {r["table_name"] for r in rows} == {"t"}


def test_pad_missing_lists_only_short_rows(spark):
    lines = lines_frame(spark, {"load/t.csv/p": [HEADER, "1,x", "2,x,y", "3", "4,'x"]})
    rows = sorted((r["line_no"], r["n_fields"], r["n_columns"], list(r["fields"])) for r in pad_missing(lines).collect())
    assert rows == [(2, 2, 3, ["1", "x", None]), (4, 1, 3, ["3", None, None])]


def test_scan_is_one_narrow_stage(spark):
    lines = lines_frame(spark, {"load/t.csv/p": [HEADER, "1,x,y"]})
    plan = scan_csv(lines, widths={"t": 3})._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert F is not None
