"""Staging computes shared casts once; its values must equal the plain conversions."""

import os

from load_lines import lines_frame
from pyspark.sql import functions as F

from quayload.operators.scan import bind, collect_bindings
from quayload.functions.convert import DEFAULT_DATE_MASK, LOB_STAGING_BYTES
from quayload.operators.stage import _conversions, convert_field, stage, table_records
from quayload.spec import collect_specs, spec_from_schema


def test_staged_values_equal_inline_conversions(spark, sf):
    lines = spark.read.parquet(os.path.join(sf, "csv_lines.parquet"))
    specs = collect_specs(spark.read.parquet(os.path.join(sf, "table_columns.parquet")))
    checked = 0
    for name, b in sorted(collect_bindings(lines, specs).items()):
        if not b.binds:
            continue
        cols = ["file_path", "line_no"] + [c.column_name for c in b.columns]
        staged = stage(lines, b).select(*cols)
        inline = table_records(lines, b).select(
            "file_path",
            "line_no",
            *[convert_field(F.col("fields")[i], c).value.alias(c.column_name) for i, c in enumerate(b.columns)],
        )
        assert staged.exceptAll(inline).count() == 0, name
        assert inline.exceptAll(staged).count() == 0, name
        checked += 1
    assert checked > 0


def test_a_filter_on_the_outcome_parses_lines_once(spark):
    lines = lines_frame(spark, {"load/t.csv/a": ["id,name", "1,x", "y,z"]})
    binding = bind("t", ["id", "name"], spec_from_schema("t", spark.sql("SELECT 1 id, 'x' name").schema))
    staged = stage(lines, binding)
    rejected = staged.where("reject IS NOT NULL")

    def parses(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all")

    assert parses(rejected) == parses(staged)
    assert [(r["line_no"], r["reject"]["reason"]) for r in rejected.collect()] == [(3, "bad_number")]


def test_later_files_of_a_table_reuse_its_expressions(spark):
    binding = bind("t", ["id", "name"], spec_from_schema("t", spark.sql("SELECT 1 id, 'x' name").schema))
    made = []
    for n in (1, 2):
        lines = lines_frame(spark, {f"load/t.csv/{n}": ["id,name", f"{n},x"]})
        made.append(_conversions(spark.sparkContext, binding, DEFAULT_DATE_MASK, LOB_STAGING_BYTES))
        assert stage(lines, binding).first()["id"] == n
    assert made[0] is made[1]
