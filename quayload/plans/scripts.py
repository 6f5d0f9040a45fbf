"""Post-load scripts: ``UPDATE`` statements kept in a folder, one file per table.

``<table>.pst`` holds what to do with a table's whole candidate, existing rows
included, after the append and before validation::

    UPDATE bugs SET bug_number = BUGS_NUMBER_SEQ.nextval WHERE bug_number IS NULL;
    UPDATE bugs SET priority = 'P1' WHERE priority = 'Urgent';
    COMMIT;

Statements run in order, each on what the one before left, and every right-hand
side reads the row as it was before its statement.  Spark's own parser reads
them, so any Spark SQL expression may stand in them.  ``<sequence>.nextval``
gives every matching row a distinct next value.  ``COMMIT`` changes nothing: the
load publishes once the candidate is valid.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayload.operators.transform import fill_sequence, update_where

CHANGED = "_changed"
# A comment, a quoted text or name, or any other character but the statement's end.
_STATEMENT = re.compile(r"(?:--[^\n]*|/\*.*?\*/|'(?:[^'\\]|\\.|'')*'|`[^`]*`|\"(?:[^\"\\]|\\.)*\"|[^;])+", re.S)
_COMMENT = re.compile(r"('(?:[^'\\]|\\.|'')*'|`[^`]*`|\"(?:[^\"\\]|\\.)*\")|--[^\n]*|/\*.*?\*/", re.S)

# Takes a number of values from the named sequence; returns the first one and the step.
Draw = Callable[[str, int], tuple[int, int]]


@dataclass(frozen=True)
class Update:
    """One statement: its plain assignments, the columns it numbers, and its condition."""

    assignments: dict[str, str]
    sequences: dict[str, str]
    condition: str


@dataclass(frozen=True)
class Script:
    """A table's statements."""

    table: str
    updates: tuple[Update, ...]

    def run(self, candidate: DataFrame, order_by: list[str], draw: Draw) -> DataFrame:
        """The changed candidate, with ``_changed`` true for each row that differs from before."""
        names = {c.lower(): c for c in candidate.columns}
        touched = sorted({c for u in self.updates for c in (*u.assignments, *u.sequences)})
        unknown = [c for c in touched if c not in names]
        if unknown:
            raise ValueError(f"the script of {self.table} sets columns that the table lacks: {unknown}")
        df = candidate.select("*", *[F.col(names[c]).alias(f"_before_{c}") for c in touched])
        for u in self.updates:
            hit = F.coalesce(F.expr(u.condition), F.lit(False))
            # Which rows match is settled before the first column changes.
            df = df.withColumn("_hit", hit)
            for column, sequence in u.sequences.items():
                df = _number(df, names[column], sequence, order_by, draw)
            df = update_where(df, {names[c]: F.expr(e) for c, e in u.assignments.items()}, F.col("_hit")).drop("_hit")
            for column in u.sequences:
                df = df.withColumn(names[column], F.coalesce(F.col(f"_next_{names[column]}"), F.col(names[column]))).drop(f"_next_{names[column]}")
        same = [F.col(f"_before_{c}").eqNullSafe(F.col(names[c])) for c in touched]
        changed: Column = F.lit(False)
        for s in same:
            changed = changed | ~s
        return df.select(*candidate.columns, changed.alias(CHANGED))


def _number(df: DataFrame, column: str, sequence: str, order_by: list[str], draw: Draw) -> DataFrame:
    """Adds ``_next_<column>``: a distinct next value for every row that matches, else NULL."""
    place = f"_next_{column}"
    # Rows that don't match hold a place already, so only the others are numbered.
    filled = fill_sequence(df.withColumn(place, F.when(~F.col("_hit"), F.lit(-1)).cast("bigint")), place, 0, order_by=order_by, flag=None)
    first, step = draw(sequence, filled.used)
    value = (F.lit(first) + F.col(place) * F.lit(step)).cast(df.schema[column].dataType)
    return filled.df.withColumn(place, F.when(F.col("_hit"), value)).select(*df.columns, place)


def parse_script(spark: SparkSession, table: str, text: str) -> Script:
    """A script from its text; anything but updates of its own table is refused."""
    updates = []
    for found in _STATEMENT.findall(text):
        statement = _COMMENT.sub(lambda m: m.group(1) or " ", found).strip()
        if not statement or statement.upper() == "COMMIT":
            continue
        plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)
        if plan.nodeName() != "UpdateTable":
            raise ValueError(f"the script of {table} holds more than UPDATE and COMMIT: {statement[:80]!r}")
        relation = plan.table()
        while relation.nodeName() == "SubqueryAlias":
            relation = relation.child()
        target = relation.multipartIdentifier().last()
        if target.lower() != table.lower():
            raise ValueError(f"the script of {table} updates {target}; a script changes only its own table")
        assignments, sequences = {}, {}
        for i in range(plan.assignments().size()):
            a = plan.assignments().apply(i)
            column, value = a.key().nameParts().last().lower(), a.value()
            parts = value.nameParts() if value.nodeName() == "UnresolvedAttribute" else None
            if parts is not None and parts.size() == 2 and parts.last().lower() == "nextval":
                sequences[column] = parts.head().upper()
            else:
                assignments[column] = value.sql()
        condition = plan.condition()
        updates.append(Update(assignments, sequences, condition.get().sql() if condition.isDefined() else "true"))
    return Script(table.lower(), tuple(updates))


def read_scripts(spark: SparkSession, folder: str) -> dict[str, Script]:
    """The scripts of a folder in any store that Spark reads, by lower-case table name.

    One small file per table reaches the driver.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.pst").load(folder).select("path", "content").collect()
    scripts = {}
    for f in files:
        table = f["path"].rsplit("/", 1)[-1][: -len(".pst")].lower()
        scripts[table] = parse_script(spark, table, bytes(f["content"]).decode("utf-8-sig"))
    return scripts
