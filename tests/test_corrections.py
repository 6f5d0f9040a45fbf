"""Previews, merged duplicates and deliveries taken back, on made-up tables."""

from datetime import datetime
from decimal import Decimal

from load_lines import lines_frame
from pyspark.sql import functions as F

from quayload.operators.changes import field_changes
from quayload.operators.constraints import Constraint
from quayload.operators.duplicates import plain_name, repointed, superseded
from quayload.plans.deliveries import undo_delivery
from quayload.plans.load import LoadInputs, Loader
from quayload.plans.state import new_work_dir
from quayload.spec import spec_from_schema


def test_changes_by_field(spark):
    kinds = "text string, amount decimal(20,8), at timestamp_ntz, bytes binary, n bigint"
    first = ("a ", Decimal("0"), datetime(2026, 7, 1, 10), b"\x0a", None)
    second = ("A ", Decimal("0.1"), datetime(2026, 7, 1, 10, 0, 0, 500), None, 0)
    rows = spark.createDataFrame([("x", *first, second), ("y", *first, first), ("z", *[None] * 5, [None] * 5)], f"id string, {kinds}, _old struct<{kinds}>")
    got = {tuple(r) for r in field_changes(rows, "id", ["text", "amount", "at", "bytes", "n"]).collect()}
    assert got == {
        ("x", "text", "A ", "a "),
        ("x", "amount", "0.10000000", "0.00000000"),
        ("x", "at", "2026-07-01 10:00:00.000500", "2026-07-01 10:00:00.000000"),
        ("x", "bytes", None, "0A"),
        ("x", "n", "0", None),
    }


def test_duplicates_and_what_names_them(spark):
    rows = [
        ("a", "Acme  Ltd", "DE", 3), ("b", " acme ltd ", "DE", 1), ("c", "ACME LTD", "DE", 1), ("d", "Acme Ltd", "FR", 0),
        ("e", None, "DE", 0), ("f", None, "DE", 0), ("g", "  ", "DE", 0), ("h", "", "DE", 0), ("i", "Solo", None, 0), ("j", "Solo", None, 0),
        ("k", "Late", "DE", None), ("l", "late", "DE", 9), ("m", "None", "DE", None), ("n", "none", "DE", None),
    ]
    accounts = spark.createDataFrame(rows, "id string, name string, country string, entered int")
    moved = superseded(accounts, "id", {"name": plain_name(F.col("name")), "country": F.col("country")}, "entered")
    assert {tuple(r) for r in moved.collect()} == {("a", "b"), ("c", "b"), ("k", "l"), ("n", "m")}
    cases = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "zz"), (4, "n")], "no int, account string")
    assert sorted(map(tuple, repointed(cases, "account", moved, "id").collect()), key=str) == [(1, "b"), (2, "b"), (3, None), (4, "m"), (4, "zz")]


def test_a_delivery_taken_back_leaves_no_trace(spark, tmp_path):
    people, pets = "id string, mail string", "id string, owner string, sitter string"
    rules = [Constraint("PEOPLE_PK", "people", "P", ("id",))]
    rules += [Constraint(f"PETS_{c}_FK", "pets", "R", (c,), parent="people") for c in ("owner", "sitter")]
    held = {"people": spark.createDataFrame([("1", "one"), ("2", "two")], people), "pets": spark.createDataFrame([("p", "5", "5")], pets)}
    for name, rows in held.items():
        rows.write.parquet(str(tmp_path / name))
    targets = {n: str(tmp_path / n) for n in held}
    files = {
        "load/people.csv/a": ["id,mail", "3,three", "1,early"],
        "load/people.csv/b": ["id,mail", "1,wrong", "2,wrong", "3,wrong", "4,wrong", "5,wrong", "6,wrong", ",wrong"],
        "load/people.csv/c": ["id,mail", "4,right"],
        "load/pets.csv": ["id,owner,sitter", "q,5,6", "r,2,"],
    }
    days = {f"load/people.csv/{f}": f"2024-01-0{d} 00:00:00" for f, d in (("a", 1), ("b", 2), ("c", 3))}

    def load(files):
        specs = {n: spec_from_schema(n, rows.schema) for n, rows in held.items()}
        return Loader(spark, LoadInputs(lines_frame(spark, files, days), None, None, None, targets), new_work_dir(spark, "test"), specs=specs, constraints=rules)

    def tables(ld, snap):
        return {n: sorted(map(tuple, ld.existing(n, snap).collect())) for n in held}

    ld = load(files)
    got = {tuple(r) for r in undo_delivery(ld, F.col("file_path") == "load/people.csv/b").collect()}
    assert got == {
        ("people", "1", "restored", "load/people.csv/a", 3, 0),
        ("people", "2", "restored", "target", 0, 0),
        ("people", "3", "restored", "load/people.csv/a", 2, 0),
        ("people", "5", "removed", None, None, 2),
        ("people", "6", "removed", None, None, 1),
    }
    other = load({f: lines for f, lines in files.items() if f != "load/people.csv/b"})
    undo_delivery(other, F.lit(False))
    assert tables(ld, ld.state.current()) == tables(other, other.state.current())
