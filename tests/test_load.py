"""Header binding, table-by-table and phased loads, dry runs and exports."""

import os

import pytest
from load_lines import lines_frame
from pyspark.sql.types import IntegerType, StructField, StructType

from quayload.jobs.maintenance import cluster_by_keys
from quayload.operators.constraints import Constraint
from quayload.plans.files import folder_loader, load_folder, published
from quayload.plans.load import LoadInputs, Loader
from quayload.plans.state import new_work_dir, read_published
from quayload.spec import ColumnSpec, TableSpec

SPEC = TableSpec(
    "t",
    (
        ColumnSpec("t", "id", 1, "NUMBER", "int", None, False, None, True, True, 9, 0),
        ColumnSpec("t", "name", 2, "VARCHAR2", "string", 10, False, None, True, True),
        ColumnSpec("t", "deleted", 3, "NUMBER", "int", None, False, "0", True, True, 9, 0),
    ),
)


def _loader(spark, files):
    inputs = LoadInputs(lines_frame(spark, files), None, None, None, targets={})
    return Loader(spark, inputs, new_work_dir(spark, "test"), specs={"t": SPEC}, constraints=[], sequences=False)


@pytest.mark.parametrize(
    "header,row,expected",
    [
        ("'NAME','Id'", "'x',1", (1, "x", 0)),
        ("id", "2", (2, None, 0)),
        ("'id','deleted'", "3,", (3, None, None)),
    ],
)
def test_header_binds_by_name(spark, header, row, expected):
    ld = _loader(spark, {"load/t.csv": [header, row]})
    (run,) = ld.stage_all()
    got = ld.accepted_rows(run).select("id", "name", "deleted").collect()
    assert [tuple(r) for r in got] == [expected]


@pytest.mark.parametrize("header,error", [("'id','nope'", "unknown"), ("'id','ID'", "repeated")])
def test_header_that_cannot_bind_skips_table(spark, header, error):
    ld = _loader(spark, {"load/t.csv": [header, "4,x"]})
    (row,) = ld.results(ld.load_tables()).collect()
    assert (row["status"], row["error"], row["rows_loaded"]) == ("skipped", error, 0)


def _write(folder, name, lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


SCHEMAS = {
    "parent": StructType([StructField("id", IntegerType())]),
    "child": StructType([StructField(n, IntegerType()) for n in ("id", "parent_id", "a", "b", "qty")]),
}
CONSTRAINTS = [
    Constraint("PARENT_PK", "parent", "P", ("id",)),
    Constraint("CHILD_PK", "child", "P", ("id",)),
    Constraint("CHILD_AB_UK", "child", "U", ("a", "b")),
    Constraint("CHILD_QTY_CK", "child", "C", ("qty",), condition="qty > 0"),
    Constraint("CHILD_PARENT_FK", "child", "R", ("parent_id",), parent="parent"),
]


@pytest.fixture()
def folder(tmp_path):
    _write(tmp_path, "child.csv", ["id,parent_id", "1,1"])
    _write(tmp_path, "parent.csv", ["id", "1"])
    _write(tmp_path, "notes.txt", ["not a table"])
    _write(tmp_path, "unknown.csv", ["x", "1"])
    return str(tmp_path)


def _status(ld, runs):
    return {r["table_name"]: (r["status"], r["error"]) for r in ld.results(runs).collect()}


def test_table_by_table_checks_child_before_parent(spark, folder):
    ld, runs = load_folder(spark, folder, SCHEMAS, new_work_dir(spark, "f6"), CONSTRAINTS)
    assert _status(ld, runs) == {
        "child": ("failed", "CHILD_PARENT_FK"),
        "parent": ("loaded", None),
        "unknown": ("skipped", "no_table"),
    }
    assert published(ld, "child").count() == 0 and published(ld, "parent").count() == 1


def test_phased_sees_every_candidate_and_reload_fails_on_keys(spark, folder):
    ld, runs = load_folder(spark, folder, SCHEMAS, new_work_dir(spark, "f6"), CONSTRAINTS, phased=True)
    assert _status(ld, runs) == {"child": ("loaded", None), "parent": ("loaded", None), "unknown": ("skipped", "no_table")}
    again = ld.load_tables_phased()
    assert _status(ld, again) == {
        "child": ("failed", "CHILD_PK"),
        "parent": ("failed", "PARENT_PK"),
        "unknown": ("skipped", "no_table"),
    }
    assert published(ld, "child").count() == 1 and published(ld, "parent").count() == 1


def test_whole_numbers_keep_their_type_range(spark, tmp_path):
    # Made-up lines at both ends of each type's range, and one past them.
    folder = tmp_path / "t.csv"
    folder.mkdir()
    (folder / "part-0.csv").write_text("i,s,b\n2147483647,32767,127\n-2147483648,-32768,-128\n2147483648,0,0\n0,32768,0\n0,0,128\n")
    schema = StructType.fromDDL("i int, s smallint, b tinyint")
    ld, runs = load_folder(spark, str(tmp_path), {"t": schema}, new_work_dir(spark, "ends"))
    assert _status(ld, runs) == {"t": ("loaded", None)}
    assert sorted(tuple(r) for r in published(ld, "t").collect()) == [(-2147483648, -32768, -128), (2147483647, 32767, 127)]
    assert [r["reason"] for r in ld.rejects().collect()] == ["numeric_overflow"] * 3


def test_dry_run_counts_parents_that_would_load(spark, tmp_path):
    # Made-up tables whose names put the parent first.
    for name, lines in {"a_parent": "id\n1\n", "b_child": "id,parent_id\n7,1\n"}.items():
        (tmp_path / f"{name}.csv").write_text(lines)
    schemas = {"a_parent": StructType.fromDDL("id int"), "b_child": StructType.fromDDL("id int, parent_id int")}
    rules = [Constraint("A_PK", "a_parent", "P", ("id",)), Constraint("B_FK", "b_child", "R", ("parent_id",), parent="a_parent")]
    ld = folder_loader(spark, str(tmp_path), schemas, new_work_dir(spark, "dry"), rules)
    assert [r.status for r in ld.load_tables(dry_run=True)] == ["would_load", "would_load"]


def test_published_table_is_read_by_name_alone(spark):
    ld = _loader(spark, {"load/t.csv": ["id,name", "1,x", "2,", "no number,y"]})
    with pytest.raises(ValueError):
        read_published(spark, ld.state.root, "other")
    assert read_published(spark, ld.state.root, "t").count() == 0
    ld.load_tables()
    got = read_published(spark, ld.state.root, "t")
    assert got.columns == ["id", "name", "deleted"]
    assert sorted(map(tuple, got.collect())) == [(1, "x", 0), (2, None, 0)]


def test_clustering_by_two_keys_reads_few_files_for_either(spark, tmp_path):
    # One account has a fifth of the rows, and some keys are NULL.
    rows = spark.range(3000).selectExpr(
        "id", "CASE WHEN id % 5 = 0 THEN 'hot' WHEN id % 97 = 0 THEN NULL ELSE sha1(CAST(id % 400 AS STRING)) END AS account", "CAST(hash(id) % 300 AS INT) AS day"
    )
    out = cluster_by_keys(rows, ["account", "day"], str(tmp_path / "c"), "id", files=64)
    assert out.drop("file_no").exceptAll(rows).count() == 0 == rows.exceptAll(out.drop("file_no")).count()
    ranges = spark.read.parquet(str(tmp_path / "c" / "_file_ranges")).collect()
    assert len(ranges) == 64 and max(r["rows"] for r in ranges) <= 48
    for key in ("account", "day"):
        counts = {r[key]: r["count"] for r in rows.groupBy(key).count().where(f"{key} IS NOT NULL").collect()}
        for value, n in counts.items():
            read = sum(r[f"min_{key}"] is not None and r[f"min_{key}"] <= value <= r[f"max_{key}"] for r in ranges)
            assert read / 64 <= 0.25 + n / 3000 + 2 / 64, (key, value)


def test_restores_take_a_mask_and_large_objects(spark, tmp_path):
    # Made-up export with a text and a binary beyond the usual cap.
    (tmp_path / "t.csv").write_text(f"id,body,data,at\n1,{'x' * 9000},{'0a' * 5000},05-mar-2026 12:07:00 am\n2,,,2026-03-05\n")
    spec = TableSpec(
        "t",
        (
            ColumnSpec("t", "id", 1, "NUMBER", "int", None, False, None, True, True, 9, 0),
            ColumnSpec("t", "body", 2, "CLOB", "string", 4000, False, None, True, True),
            ColumnSpec("t", "data", 3, "BLOB", "binary", 4000, False, None, True, True),
            ColumnSpec("t", "at", 4, "DATE", "timestamp_ntz", 32, False, None, True, True),
        ),
    )
    for cap, loaded in ((None, 1), (4000, 0)):
        ld = folder_loader(spark, str(tmp_path), {}, new_work_dir(spark, "restore"), specs={"t": spec}, date_mask="DD-MON-YYYY HH12:MI:SS AM", lob_bytes=cap)
        (run,) = ld.load_tables()
        assert (run.status, run.accepted) == ("loaded", loaded)
        assert [(len(r["body"]), len(r["data"]), str(r["at"])) for r in published(ld, "t").collect()] == [(9000, 5000, "2026-03-05 00:07:00")] * loaded
