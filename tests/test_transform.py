"""Post-load transforms: conditional updates, sequence numbering and merges."""

import pytest
from pyspark.sql import functions as F

from quayload.operators.transform import fill_sequence, latest_per_key, update_where, upsert

# Made-up bug rows: id, name, bug_number.
BUGS = [("a", "Crash, on save", 7), ("b", "Can't log in", None), ("c", "Typo", None), ("d", "Slow list", 3)]


@pytest.fixture(scope="module")
def bugs(spark):
    return spark.createDataFrame(BUGS, "id string, name string, bug_number bigint")


def _numbers(result):
    return {r["id"]: r["bug_number"] for r in result.df.collect()}


def test_fill_from_default_start(bugs):
    out = fill_sequence(bugs, "bug_number", start=8, order_by=["id"])
    assert _numbers(out) == {"a": 7, "b": 8, "c": 9, "d": 3}
    assert (out.used, out.first, out.last) == (2, 8, 9)


def test_fill_with_start_and_increment(bugs):
    assert _numbers(fill_sequence(bugs, "bug_number", start=100, increment=10, order_by=["id"])) == {"a": 7, "b": 100, "c": 110, "d": 3}


def test_fill_spreads_over_ranges(spark):
    # A range for every NULL row: numbering must still follow the order key.
    rows = [(i, None if i % 3 else i) for i in range(2000)]
    df = spark.createDataFrame(rows, "k bigint, v bigint")
    out = fill_sequence(df, "v", start=1, order_by=["k"], flag=None, rows_per_range=1)
    got = {r["k"]: r["v"] for r in out.df.collect()}
    nulls = [k for k, v in rows if v is None]
    assert all(got[k] == i + 1 for i, k in enumerate(nulls))
    assert all(got[k] == v for k, v in rows if v is not None)


def test_update_where_reads_old_row(spark):
    df = spark.createDataFrame([(None, None), (None, "Open"), ("p2", None), ("", "x")], "priority string, status string")
    out = update_where(df, {"priority": "'P3'", "status": "coalesce(status, priority, 'New')"}, "priority IS NULL")
    assert [tuple(r) for r in out.collect()] == [("P3", "New"), ("P3", "Open"), ("p2", None), ("", "x")]


def test_upsert_source_wins_with_nulls(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    source = spark.createDataFrame([(2, None), (3, "c")], "k int, v string")
    assert sorted(tuple(r) for r in upsert(target, source, ["k"]).collect()) == [(1, "a"), (2, None), (3, "c")]


def test_latest_per_key(spark):
    rows = [("x", 1, "old"), ("x", 2, "new"), ("y", 1, "only")]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    got = {r["k"]: (r["v"], r["versions"]) for r in latest_per_key(df, ["k"], ["t"]).collect()}
    assert got == {"x": ("new", 2), "y": ("only", 1)}


def test_numbering_deals_many_rows_over_several_tasks(spark):
    rows = spark.range(500_001).withColumn("n", F.lit(None).cast("bigint"))
    filled = fill_sequence(rows, "n", 1, order_by=["id"], flag=None).df
    assert filled.where("n = id + 1").count() == 500_001
    assert filled.select(F.spark_partition_id()).distinct().count() == 3
