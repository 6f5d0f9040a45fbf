"""Finds records that were entered twice and moves what refers to them to the one that stays."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plain_name(name: Column) -> Column:
    """A name in lower case, without spaces at its ends and with single spaces inside."""
    return F.lower(F.trim(F.regexp_replace(name, " +", " ")))


def superseded(rows: DataFrame, key: str, same: dict[str, Column], first: str) -> DataFrame:
    """The rows that duplicate another one: their ``key`` and ``survivor_id``.

    Rows are duplicates if all values of ``same`` are equal and none is NULL or
    blank.  Of each group the row with the earliest ``first`` survives, NULL counting
    as latest and ties going to the smallest key.  The survivor comes from an
    aggregation, so a group that holds a large share of all rows is reduced in every
    task before the shuffle.
    """
    named = rows.select(F.col(key).alias("_key"), F.col(first).alias("_first"), *[c.alias(f"_{n}") for n, c in same.items()])
    names = [f"_{n}" for n in same]
    named = named.where(reduce(lambda a, b: a & b, [F.trim(n) != "" for n in names]))
    order = F.struct(F.col("_first").isNull(), F.col("_first"), F.col("_key"))
    groups = named.groupBy(*names).agg(F.min_by("_key", order).alias("survivor_id"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return named.join(groups, names).where("_key != survivor_id").select(F.col("_key").alias(key), "survivor_id")


def repointed(rows: DataFrame, column: str, moved: DataFrame, key: str) -> DataFrame:
    """The same rows, naming the survivor in ``column`` where they named a superseded record."""
    to = moved.select(F.col(key).alias("_from"), F.col("survivor_id").alias("_to"))
    joined = rows.join(to, F.col(column) == F.col("_from"), "left")
    return joined.withColumn(column, F.coalesce("_to", column)).select(*rows.columns)
