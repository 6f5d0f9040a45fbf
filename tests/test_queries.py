"""Jobs over the shared tables compared with reference SQL run by DuckDB."""

import math

import pytest

from quayload.jobs import directory, maintenance, tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _same(spark_df, duck, sql):
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=repr)
    want = sorted((tuple(_norm(v) for v in r) for r in duck.execute(sql).fetchall()), key=repr)
    assert got == want


@pytest.mark.parametrize(
    "job,sql",
    [
        (tables.lineitem_duplicate_keys, tables.LINEITEM_DUPLICATE_KEYS_SQL),
        (tables.part_name_widths, tables.PART_NAME_WIDTHS_SQL),
        (tables.documents_lob_widths, tables.DOCUMENTS_LOB_WIDTHS_SQL),
        (maintenance.update_where, maintenance.UPDATE_WHERE_SQL),
        (directory.table_specs, directory.RESOLVE_TABLE_SPECS_SQL),
    ],
    ids=["lineitem_duplicate_keys", "part_name_widths", "documents_lob_widths", "update_where", "resolve_table_specs"],
)
def test_against_sql(spark, sf, duck, job, sql):
    _same(job(spark, sf), duck, sql)


def test_cluster_by_key_keeps_rows_and_splits_ranges(spark, sf):
    cases = spark.read.parquet(f"{sf}/cases.parquet")
    out = maintenance.cluster_cases_by_account(spark, sf)
    assert _rows(out) == _rows(cases)
    ranges = spark.read.parquet(out.inputFiles()[0].rsplit("/", 1)[0] + "/_file_ranges").collect()
    assert sum(r["rows"] for r in ranges) == cases.count()
    spans = sorted((r["min_key"], r["max_key"]) for r in ranges if r["min_key"] is not None)
    # Ranges overlap at most at a shared boundary key.
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
