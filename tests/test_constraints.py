"""Key, check and foreign-key validation over whole tables."""

import pytest

from quayload.operators.constraints import (
    Constraint,
    check_foreign_key,
    check_unique,
    duplicate_keys,
    missing_parent_rows,
    violated_checks,
    violation_counts,
)

# Made-up child rows: (id, parent_id, a, b, qty) with one of each violation.
CHILD = [
    (1, 1, 1, 1, 5),
    (1, 2, 1, 2, 5),
    (None, 1, 2, 1, 5),
    (3, 9, None, None, 5),
    (4, None, None, None, None),
    (5, 1, 3, None, 0),
    (6, 1, 3, None, 1),
]
SCHEMA = "id int, parent_id int, a int, b int, qty int"
PK = Constraint("CHILD_PK", "child", "P", ("id",))
UK = Constraint("CHILD_AB_UK", "child", "U", ("a", "b"))
CK = Constraint("CHILD_QTY_CK", "child", "C", ("qty",), condition="qty > 0")
FK = Constraint("CHILD_PARENT_FK", "child", "R", ("parent_id",), parent="parent")
PARENT_PK = Constraint("PARENT_PK", "parent", "P", ("id",))


@pytest.fixture(scope="module")
def frames(spark):
    return spark.createDataFrame(CHILD, SCHEMA), spark.createDataFrame([(1,), (2,)], "id int")


def test_primary_key(frames):
    child, _ = frames
    rows = {tuple(r["key_values"]) if r["key_values"] else None: r["rows"] for r in check_unique(child, PK).collect()}
    assert rows == {("1",): 2, None: 1}


def test_unique_key_nulls_equal_unless_all_null(frames):
    child, _ = frames
    rows = {tuple(r["key_values"]): r["rows"] for r in check_unique(child, UK).collect()}
    assert rows == {("3", None): 2}


def test_check_passes_on_null(frames):
    child, _ = frames
    assert [r["id"] for r in violated_checks(child, [CK], keep=("id",)).collect()] == [5]


def test_foreign_key_exempts_nulls(frames):
    child, parent = frames
    assert [r["id"] for r in check_foreign_key(child, parent, FK, ("id",), keep=("id",)).collect()] == [3]
    assert [r["id"] for r in missing_parent_rows(child, parent, ["parent_id"], ["id"]).collect()] == [3]


def test_violation_counts(frames):
    child, parent = frames
    counts = violation_counts({"child": child, "parent": parent}, [PK, UK, CK, FK], [PK, UK, CK, FK, PARENT_PK])
    assert {r["constraint_name"]: r["violating_rows"] for r in counts.collect()} == {
        "CHILD_PK": 3,
        "CHILD_AB_UK": 2,
        "CHILD_QTY_CK": 1,
        "CHILD_PARENT_FK": 1,
    }


def test_duplicate_keys_brute_force(spark):
    import random

    rng = random.Random(7)
    rows = [(rng.choice([None, 1, 2, 3]), rng.choice([None, 1, 2])) for _ in range(300)]
    df = spark.createDataFrame(rows, "k1 int, k2 int")
    expected = {}
    for r in rows:
        if r != (None, None):
            expected[r] = expected.get(r, 0) + 1
    expected = {k: v for k, v in expected.items() if v > 1}
    got = {(r["k1"], r["k2"]): r["rows"] for r in duplicate_keys(df, ["k1", "k2"]).collect()}
    assert got == expected


@pytest.mark.parametrize("limit", [0, 100])
def test_bounded_broadcast_keeps_every_row(spark, limit):
    from quayload.operators.constraints import bounded_broadcast

    df = spark.createDataFrame([(i % 7, f"k{i}") for i in range(50)] + [(None, None)], "a int, b string")
    got = sorted(bounded_broadcast(df, limit).collect(), key=repr)
    assert got == sorted(df.collect(), key=repr)


def test_missing_parent_rows_brute_force(spark):
    from quayload.operators.constraints import missing_parent_rows

    # Repeated child keys, NULL keys on both sides and a parent key held twice.
    child_rows = [(i, f"a{i % 9}") for i in range(60)] + [(100, None), (101, "a3"), (102, "zz")]
    parent_rows = [(f"a{j}",) for j in range(0, 9, 2)] + [("a4",), (None,)]
    child = spark.createDataFrame(child_rows, "id int, account string")
    parent = spark.createDataFrame(parent_rows, "pid string")
    got = sorted(r["id"] for r in missing_parent_rows(child, parent, ["account"], ["pid"]).collect())
    have = {p for (p,) in parent_rows if p is not None}
    want = sorted(i for i, a in child_rows if a is not None and a not in have)
    assert got == want
