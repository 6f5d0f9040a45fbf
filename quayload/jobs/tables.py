"""Checks and loads over plain Parquet tables, the way the loader applies them.

These run the loader's key checks, width checks and merges on any table:
before enabling a key, before exporting text to a fixed-width column, or
when a batch of changed rows arrives as a table rather than as files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayload.functions.convert import LOB_STAGING_BYTES, byte_length
from quayload.jobs.common import table
from quayload.operators.constraints import duplicate_keys
from quayload.sources.export import one_line_text


def width_check(df: DataFrame, key: str, column: str, width: int) -> DataFrame:
    """Byte length of ``column`` against a ``width``-byte text column, never truncating.

    Columns: the key, bytes (NULL for NULL), too_long (false for NULL) and
    value (the text when it fits, else NULL).
    """
    nbytes = byte_length(F.col(column))
    too_long = F.coalesce(nbytes > F.lit(width), F.lit(False))
    return df.select(
        key,
        nbytes.cast("int").alias("bytes"),
        too_long.alias("too_long"),
        F.when(~too_long, F.col(column)).alias("value"),
    )


def lob_width_check(df: DataFrame, key: str, column: str, cap: int = LOB_STAGING_BYTES) -> DataFrame:
    """Bytes of ``column`` written as a one-line large-text field, against the staging cap."""
    nbytes = byte_length(one_line_text(F.col(column)))
    return df.select(key, nbytes.cast("bigint").alias("bytes"), F.coalesce(nbytes > F.lit(cap), F.lit(False)).alias("too_long"))


def lineitem_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(order key, line number) pairs held by more than one lineitem row."""
    return duplicate_keys(table(spark, data_dir, "lineitem"), ["l_orderkey", "l_linenumber"])


def part_name_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part names checked against a 10-byte text column."""
    return width_check(table(spark, data_dir, "part"), "p_partkey", "p_name", 10)


def documents_lob_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document texts, as one-line fields, checked against the 4000-byte staging cap."""
    return lob_width_check(table(spark, data_dir, "documents"), "doc_id", "text")


# Reference SQL of the checks above, for comparing results in tests.
LINEITEM_DUPLICATE_KEYS_SQL = """
SELECT l_orderkey, l_linenumber, count(*) AS rows
FROM lineitem
WHERE l_orderkey IS NOT NULL OR l_linenumber IS NOT NULL
GROUP BY l_orderkey, l_linenumber
HAVING count(*) > 1
"""

PART_NAME_WIDTHS_SQL = """
SELECT p_partkey, CAST(strlen(p_name) AS INTEGER) AS bytes,
       coalesce(strlen(p_name) > 10, false) AS too_long,
       CASE WHEN strlen(p_name) <= 10 THEN p_name END AS value
FROM part
"""

DOCUMENTS_LOB_WIDTHS_SQL = """
SELECT doc_id, CAST(strlen(replace(replace(text, chr(13), ' '), chr(10), ' ')) AS BIGINT) AS bytes,
       coalesce(strlen(replace(replace(text, chr(13), ' '), chr(10), ' ')) > 4000, false) AS too_long
FROM documents
"""
