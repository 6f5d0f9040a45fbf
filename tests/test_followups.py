"""Saved keys, change history, salvaged rejects and catalog proposals, on made-up records."""

import random

from load_lines import lines_frame
from quayload.operators.constraints import Constraint
from quayload.operators.history import version_history
from quayload.plans.keys import KeyIndex, check_files, constraint_keys, in_turns
from quayload.plans.load import LoadInputs, Loader
from quayload.plans.state import new_work_dir
from quayload.sources.lines import read_load_directory
from quayload.spec import ColumnSpec, TableSpec, spec_from_schema

RULES = [Constraint("T_PK", "t", "P", ("id",)), Constraint("T_AB_UK", "t", "U", ("a", "b"))]


def test_keys_of_five_loads_equal_one_pass(spark, tmp_path):
    rng = random.Random(2)

    def value():
        return rng.choice(["", "x", "y", "z", "1:x", "-"])

    old = [(str(i), value() or None, value() or None) for i in range(5)]
    spark.createDataFrame(old, "id string, a string, b string").write.parquet(str(tmp_path / "t"))
    files = {f"load/t.csv/{n}": ["id,a,b", *(f"{rng.choice(['', rng.randint(0, 40)])},{value()},{value()}" for _ in range(8))] for n in "edcba"}
    arrived = {f"load/t.csv/{n}": f"2024-01-0{day} 00:00:00" for n, day in zip("edcba", (1, 2, 2, 3, 4))}
    inputs = LoadInputs(lines_frame(spark, files, arrived), None, None, None, {"t": str(tmp_path / "t")})
    specs = {"t": spec_from_schema("t", spark.read.parquet(str(tmp_path / "t")).schema)}
    ld = Loader(spark, inputs, new_work_dir(spark, "keys"), specs=specs, constraints=RULES, sequences=False)

    rows = [("target", 0, *r) for r in old]
    for path in sorted(files, key=lambda p: (arrived[p], p)):
        for no, line in enumerate(files[path][1:], 2):
            if line != "":
                rows.append((path, no, *(v or None for v in line.split(","))))
    want, holder = set(), {}
    for path, no, i, a, b in rows:
        for name, key in (("T_PK", (i,)), ("T_AB_UK", (a, b))):
            if any(v is not None for v in key):
                first = holder.setdefault((name, key), (path, no))
                if first != (path, no) and path != "target":
                    want.add((name, "t", path, no, key, *first))
    got = [(r[0], r[1], r[2], r[3], tuple(r[4]), r[5], r[6]) for r in check_files(ld).collect()]
    assert len(got) == len(want) > 20 and set(got) == want


def test_a_load_reads_only_the_buckets_it_needs(spark, tmp_path):
    rows = spark.range(500).selectExpr("CAST(id AS STRING) id", "'a' a", "CAST(id AS STRING) b", "'f' file_path", "CAST(id AS INT) line_no")
    keys = constraint_keys(rows, RULES)
    index = KeyIndex(spark, str(tmp_path / "index"))
    index.add(keys.withColumnsRenamed({"file_path": "holder_file", "line_no": "holder_line_no"}))
    read = index.saved([3, 5])
    assert {f.rsplit("bucket=", 1)[1].split("/")[0] for f in read.inputFiles()} >= {"3", "5"}
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan or "PartitionFilters: [bucket" in plan
    assert 0 < read.count() < 200


def test_versions_drop_only_repeats_of_the_one_before(spark):
    # Times as text sort like times.
    rows = [("k", t, f, n, v) for t, f, n, v in [(None, "", 0, "A"), ("1", "f", 1, "A"), ("2", "f", 1, "x"), ("2", "g", 1, "y"), ("2", "g", 2, "B"), ("3", "f", 1, "A")]]
    rows += [("n", "1", "f", 1, None), ("n", "2", "f", 1, None), ("n", "3", "f", 1, "")]
    out = version_history(spark.createDataFrame(rows, "id string, at string, file string, line int, v string"), "id", "at", ["file", "line"])
    assert sorted(map(tuple, out.collect()), key=str) == [
        ("k", 1, None, "2", "A"),
        ("k", 2, "2", "3", "B"),
        ("k", 3, "3", None, "A"),
        ("n", 1, "1", "3", None),
        ("n", 2, "3", None, ""),
    ]


SPEC = TableSpec(
    "t",
    (
        ColumnSpec("t", "id", 1, "NUMBER", "int", None, False, None, True, True, 9, 0),
        ColumnSpec("t", "name", 2, "VARCHAR2", "string", 5, False, None, True, True),
        ColumnSpec("t", "made", 3, "DATE", "timestamp_ntz", 32, False, None, True, True),
        ColumnSpec("t", "code", 4, "CHAR", "string", 2, True, None, True, True),
    ),
)


def _loader(spark, lines):
    return Loader(spark, LoadInputs(lines, None, None, None, {}), new_work_dir(spark, "test"), specs={"t": SPEC}, constraints=[], sequences=False)

def test_turns_stay_few_and_change_no_clash(spark, tmp_path, monkeypatch):
    assert in_turns([10] * 3, 0, 10) == [0, 1, 2] and in_turns([], 5) == []
    turns = in_turns([100] * 10_000, 5_000)
    assert turns == sorted(turns) and turns[-1] < 10

    files = {f"load/t.csv/{n}": ["id,a,b", *(f"{k % (n + 2)},x,{k}" for k in range(4))] for n in range(6)}
    spark.createDataFrame([("1", "x", "y")], "id string, a string, b string").write.parquet(str(tmp_path / "t"))
    specs = {"t": spec_from_schema("t", spark.read.parquet(str(tmp_path / "t")).schema)}

    def clashes():
        inputs = LoadInputs(lines_frame(spark, files), None, None, None, {"t": str(tmp_path / "t")})
        found = check_files(Loader(spark, inputs, new_work_dir(spark, "turns"), specs=specs, constraints=RULES, sequences=False))
        return sorted(map(str, found.collect()))

    together = clashes()
    monkeypatch.setattr("quayload.plans.keys.in_turns", lambda lines, saved: list(range(len(lines))))
    assert together == clashes() and together


def test_only_rejected_lines_keep_their_text(spark):
    specs = {"t": spec_from_schema("t", spark.sql("SELECT 1 id, 'x' name").schema)}
    inputs = LoadInputs(lines_frame(spark, {"load/t.csv/a": ["id,name", "1,x", "y,z"]}), None, None, None, {})
    (run,) = Loader(spark, inputs, new_work_dir(spark, "text"), specs=specs, constraints=[], sequences=False).stage_all()
    rows = run.staged.orderBy("line_no").select("id", "name", "raw", "fields").collect()
    assert [tuple(r) for r in rows] == [(1, "x", None, None), (None, "z", "y,z", ["y", "z"])]
    assert run.rows_read == 2 and run.rows_rejected == 1
