"""Constraint validation over whole candidate tables.

Parquet tables enforce no keys or checks, so a load validates its candidate
(existing rows plus accepted new rows) with queries before publishing:

* primary and unique keys: an aggregation on the key, partially combined on
  the map side so a frequent key is collapsed before the shuffle;
* NOT NULL and CHECK conditions: one pass evaluating every condition;
* foreign keys: distinct child keys (pre-aggregated, which also absorbs a hot
  parent key) anti-joined with the parent's key.

Rules: a unique key ignores rows whose key is entirely NULL and otherwise
treats NULLs as equal; a primary key also reports rows with a NULL part; a
CHECK fails only when its condition is false, never when unknown; a foreign
key with any NULL part is exempt.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Orphan keys are broadcast back to the child rows only up to this many.
BROADCAST_KEY_LIMIT = 1_000_000


@dataclass(frozen=True)
class Constraint:
    name: str
    table: str
    kind: str  # P, U, R or C
    columns: tuple[str, ...]
    parent: str | None = None
    condition: str | None = None
    enabled: bool = True


def collect_constraints(table_constraints: DataFrame) -> list[Constraint]:
    """Declared constraints (one small catalog row each), table names in lower case."""
    rows = table_constraints.orderBy("constraint_name").collect()
    return [
        Constraint(
            name=r["constraint_name"],
            table=r["table_name"].lower(),
            kind=r["constraint_type"],
            columns=tuple(c.lower() for c in (r["column_names"] or [])),
            parent=r["r_table_name"].lower() if r["r_table_name"] else None,
            condition=r["search_condition"],
            enabled=(r["status"] == "ENABLED"),
        )
        for r in rows
    ]


def primary_key(constraints: list[Constraint], table: str) -> Constraint | None:
    for c in constraints:
        if c.table == table and c.kind == "P":
            return c
    return None


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_KEY_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after counting it within ``limit`` rows.

    ``df`` is computed once and saved in the session's checkpoint folder, so
    counting it and joining with it do not repeat the shuffles behind it.
    """
    saved = df.checkpoint(eager=True)
    n = saved.limit(limit + 1).count()
    return F.broadcast(saved) if n <= limit else saved


def any_null(cols: tuple[str, ...]) -> Column:
    out = F.col(cols[0]).isNull()
    for c in cols[1:]:
        out = out | F.col(c).isNull()
    return out


def all_null(cols: tuple[str, ...]) -> Column:
    out = F.col(cols[0]).isNull()
    for c in cols[1:]:
        out = out & F.col(c).isNull()
    return out


def duplicate_keys(df: DataFrame, keys: list[str], count_as: str = "rows") -> DataFrame:
    """Key values held by two or more rows, with their row count.

    Rows whose key is entirely NULL are ignored; otherwise NULLs compare
    equal, as grouping does.  Partial counts per task collapse a frequent
    key before the shuffle.
    """
    return (
        df.where(~all_null(tuple(keys)))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_as))
        .where(F.col(count_as) > 1)
    )


def missing_parent_rows(child: DataFrame, parent: DataFrame, child_keys: list[str], parent_keys: list[str]) -> DataFrame:
    """Child rows whose key (no part NULL) matches no parent key.

    The distinct child keys are anti-joined with the distinct parent keys;
    only the missing keys, when few enough, are broadcast back to the child
    rows, so neither side is broadcast unchecked.
    """
    fk = tuple(child_keys)
    keyed = child.where(~any_null(fk))
    child_distinct = keyed.select(*fk).distinct()
    parent_distinct = parent.select(*[F.col(p).alias(k) for p, k in zip(parent_keys, fk)]).where(~any_null(fk)).distinct()
    missing = bounded_broadcast(child_distinct.join(parent_distinct, on=list(fk), how="left_anti"))
    return keyed.join(missing, on=list(fk), how="left_semi")


def check_unique(candidate: DataFrame, c: Constraint) -> DataFrame:
    """Duplicate key values (and, for a primary key, NULL-key rows).

    Columns: constraint_name, table_name, key_values (array of text, NULL for
    the NULL-key row), rows.
    """
    keys = c.columns
    dups = (
        duplicate_keys(candidate, list(keys))
        .select(
            F.lit(c.name).alias("constraint_name"),
            F.lit(c.table).alias("table_name"),
            F.array(*[F.col(k).cast("string") for k in keys]).alias("key_values"),
            "rows",
        )
    )
    if c.kind != "P":
        return dups
    nulls = (
        candidate.where(any_null(keys))
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 0)
        .select(
            F.lit(c.name).alias("constraint_name"),
            F.lit(c.table).alias("table_name"),
            F.lit(None).cast("array<string>").alias("key_values"),
            "rows",
        )
    )
    return dups.unionByName(nulls)


def count_unique_violations(candidate: DataFrame, c: Constraint) -> int:
    """Rows whose key value is held more than once, plus NULL-key rows for P."""
    row = check_unique(candidate, c).agg(F.sum("rows").alias("n")).collect()[0]
    return int(row["n"] or 0)


def violated_checks(candidate: DataFrame, checks: list[Constraint], keep: tuple[str, ...]) -> DataFrame:
    """One row per row and CHECK constraint it breaks, in a single pass.

    Columns: constraint_name, table_name, and the ``keep`` columns.
    """
    if not checks:
        raise ValueError("no CHECK constraints given")
    broken = F.array_compact(
        F.array(*[F.when(~F.coalesce(F.expr(c.condition), F.lit(True)), F.lit(c.name)) for c in checks])
    )
    table = checks[0].table
    return candidate.select(*keep, F.explode(broken).alias("constraint_name")).select(
        "constraint_name", F.lit(table).alias("table_name"), *keep
    )


def count_check_violations(candidate: DataFrame, checks: list[Constraint]) -> dict[str, int]:
    if not checks:
        return {}
    aggs = [F.count(F.when(~F.coalesce(F.expr(c.condition), F.lit(True)), True)).alias(f"c{i}") for i, c in enumerate(checks)]
    row = candidate.agg(*aggs).collect()[0]
    return {c.name: int(row[f"c{i}"]) for i, c in enumerate(checks)}


def orphan_keys(child: DataFrame, parent: DataFrame, c: Constraint, parent_key: tuple[str, ...], source_col: str | None = None) -> DataFrame:
    """Child key values with no parent row, with their row and source counts.

    Columns: the foreign key columns, ``child_rows`` and (with
    ``source_col``) ``files``.
    """
    fk = c.columns
    aggs = [F.count(F.lit(1)).alias("child_rows")]
    if source_col:
        aggs.append(F.count_distinct(source_col).alias("files"))
    child_keys = child.where(~any_null(fk)).groupBy(*fk).agg(*aggs)
    parent_keys = parent.select(*[F.col(p).alias(k) for p, k in zip(parent_key, fk)]).where(~any_null(fk)).distinct()
    return child_keys.join(parent_keys, on=list(fk), how="left_anti")


def check_foreign_key(child: DataFrame, parent: DataFrame, c: Constraint, parent_key: tuple[str, ...], keep: tuple[str, ...]) -> DataFrame:
    """Child rows whose key matches no parent row (NULL parts exempt).

    Columns: constraint_name, table_name, the ``keep`` columns and the key.
    """
    fk = c.columns
    missing = bounded_broadcast(orphan_keys(child, parent, c, parent_key).select(*fk))
    rows = child.where(~any_null(fk)).join(missing, on=list(fk), how="left_semi")
    extra = [k for k in fk if k not in keep]
    return rows.select(F.lit(c.name).alias("constraint_name"), F.lit(c.table).alias("table_name"), *keep, *extra)


def count_orphans(child: DataFrame, parent: DataFrame, c: Constraint, parent_key: tuple[str, ...]) -> int:
    row = orphan_keys(child, parent, c, parent_key).agg(F.sum("child_rows").alias("n")).collect()[0]
    return int(row["n"] or 0)


def _count_row(c: Constraint, counted: DataFrame) -> DataFrame:
    """A one-row frame naming the constraint, from a frame holding column ``n``."""
    return counted.select(
        F.lit(c.name).alias("constraint_name"),
        F.lit(c.table).alias("table_name"),
        F.lit(c.kind).alias("constraint_type"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("violating_rows"),
    )


def violation_counts(
    tables: dict[str, DataFrame],
    rules: list[Constraint],
    all_constraints: list[Constraint],
    parents: dict[str, DataFrame] | None = None,
) -> DataFrame | None:
    """Rows breaking each constraint, as one lazily unioned frame.

    ``tables`` maps a table to the rows checked (a candidate or the existing
    rows); ``parents`` maps a parent table to its rows for foreign keys and
    defaults to ``tables``.  Unique keys count rows whose key is held more
    than once, plus NULL-key rows for a primary key; CHECK constraints count
    rows where the condition is false; foreign keys count orphan child rows,
    or every keyed row when the parent has no rows or no primary key.
    Columns: constraint_name, table_name, constraint_type, violating_rows.
    """
    parents = tables if parents is None else parents
    parts: list[DataFrame] = []
    for c in rules:
        rows = tables.get(c.table)
        if rows is None:
            continue
        if c.kind in ("P", "U"):
            counted = check_unique(rows, c).agg(F.sum("rows").alias("n"))
        elif c.kind == "C":
            counted = rows.agg(F.count(F.when(~F.coalesce(F.expr(c.condition), F.lit(True)), True)).alias("n"))
        elif c.kind == "R":
            parent = parents.get(c.parent)
            pk = primary_key(all_constraints, c.parent) if c.parent else None
            if parent is None or pk is None:
                counted = rows.where(~any_null(c.columns)).agg(F.count(F.lit(1)).alias("n"))
            else:
                counted = orphan_keys(rows, parent, c, pk.columns).agg(F.sum("child_rows").alias("n"))
        else:
            continue
        parts.append(_count_row(c, counted))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
