"""Change history: successive versions of a record with their periods of validity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayload.operators.transform import latest_per_key


def version_history(records: DataFrame, key: str, since: str, order: list[str]) -> DataFrame:
    """Number each key's versions and say from when to when each was valid.

    ``since`` is the time a record came in, NULL for the oldest.  Of a key's records
    with one such time the last in ``order`` counts.  A record equal to the one
    just before it in every other column, NULLs included, is no new version, so
    A, A, B gives two versions and A, B, A three.

    Columns: the key, ``version`` from 1 on, ``valid_from``, ``valid_to`` (the next
    version's start, NULL for the last) and the records' other columns.  A key's
    records are first reduced to one per time, so the windows hold few rows each.
    """
    values = [c for c in records.columns if c not in (key, since, *order)]
    kept = latest_per_key(records, [key, since], order, count_as=None)
    in_time = Window.partitionBy(key).orderBy(F.col(since).asc_nulls_first())
    state = F.struct(*values)
    changed = kept.withColumn("_same", state.eqNullSafe(F.lag(state).over(in_time))).where(~F.col("_same"))
    return changed.select(
        key,
        F.row_number().over(in_time).alias("version"),
        F.col(since).alias("valid_from"),
        F.lead(since).over(in_time).alias("valid_to"),
        *values,
    )
