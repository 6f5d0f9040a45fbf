"""Loads of several source files, each on its own, with shared Spark jobs.

Every file is appended to the targets as the files before it left them, and is
published or fails alone.  Running these loads one after the other costs several
jobs and a pass over the whole target per file.  :func:`plan_file_loads` does the
same for many files at once: it stages their lines together and finds, per
constraint, which files' rows get in each other's way or need each other.  From
these few facts a walk over the files in order tells which of them load.  Nothing
is published here; the caller commits the outcomes one by one.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayload.operators.constraints import Constraint, any_null, all_null, primary_key
from quayload.operators.scan import records
from quayload.operators.transform import fill_sequence
from quayload.plans.load import FILLED, TABLE_THREADS, Loader, Sequence, TableRun

# Place of a row's file among the files that are loaded; 0 for rows that the target holds already.
FILE = "_file"


@dataclass
class FileLoad:
    """One file's load: what was read, and what to publish if it loads."""

    path: str
    table: str
    place: int
    run: TableRun = field(default_factory=lambda: TableRun(""))
    # The sequence that numbers the table's NULL keys, and how many this file has.
    sequence: Sequence | None = None
    unnumbered: int = 0
    segment: str | None = None


@dataclass
class _NewRows:
    """A table's accepted rows of all files, with NULL keys numbered as if every file loaded."""

    folder: str
    rows: DataFrame


def plan_file_loads(make_loader: Callable[[list[FileLoad]], Loader], groups: list[list[FileLoad]]) -> list[FileLoad]:
    """Stage, number and validate files; their loads with outcomes, in the order of their places.

    Each group holds files of one table that share a header, and has a loader that
    reads only their lines.
    """
    with ThreadPoolExecutor(TABLE_THREADS) as pool:
        staged = list(pool.map(lambda files: _stage(make_loader(files), files), groups))
    first = staged[0][0]
    loads = sorted((f for files in groups for f in files), key=lambda f: f.place)
    parts: dict[str, list[DataFrame]] = {}
    for files, (_, rows) in zip(groups, staged):
        if rows is not None:
            parts.setdefault(files[0].table, []).append(rows)
    live = [f for f in loads if f.run.status is None]
    new: dict[str, _NewRows] = {}

    def number(run: TableRun) -> None:
        new[run.name] = _number(first, run.name, parts[run.name], [f for f in live if f.table == run.name])

    first.each(number, [TableRun(t) for t in sorted(parts)])
    late: dict[int, int] = {}
    while live:
        _decide(first, live, _conflicts(first, new, live, late))
        moved = _late(live)
        if moved == late or not _numbers_matter(first, new, live):
            late = moved
            break
        # Other files load than these numbers stood for, and a number may decide on a later file.
        late = moved
    _write_renumbered(first, new, live, late)
    return loads


def _stage(loader: Loader, files: list[FileLoad]) -> tuple[Loader, DataFrame | None]:
    """Stage a group's files and note their row counts; the loader and the accepted rows, if the header binds."""
    run = TableRun(files[0].table)
    binding = loader.bindings[run.name]
    if binding.binds and run.name in loader.specs:
        loader.stage_table(run)
        lines = run.staged
        rejected = F.count("reject")
    else:
        run.status, run.error = "skipped", binding.error or "no_table"
        lines = records(loader.inputs.lines, loader.inputs.root).where(~F.col("is_header"))
        rejected = F.lit(0).cast("bigint")
    counts = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"), rejected.alias("rejected"))
    found = {r["file_path"]: (r["lines"], r["rejected"]) for r in counts.collect()}
    for f in files:
        read, bad = found.get(f.path, (0, 0))
        f.run = TableRun(f.table, read, bad, read - bad, run.status, run.error)
    if run.status == "skipped":
        return loader, None
    places = loader.spark.createDataFrame([(f.path, f.place) for f in files], f"_source string, {FILE} int")
    return loader, loader.accepted_rows(run).join(F.broadcast(places), "_source")


def _number(loader: Loader, table: str, parts: list[DataFrame], files: list[FileLoad]) -> _NewRows:
    """Write a table's new rows, a folder per file, with NULL keys numbered in the files' order."""
    rows = _union(parts)
    seq = loader.sequences.get(table)
    if seq is not None:
        pk = primary_key(loader.constraints, table)
        order = [FILE, "_line_no", *[c for c in (pk.columns if pk else ()) if c in rows.columns]]
        start = loader.state.current().sequences[seq.name] + seq.increment
        rows = fill_sequence(rows.drop(FILLED), seq.column, start, seq.increment, order_by=order, flag=FILLED).df.select(*rows.columns)
    folder = loader.state.segment_path(table)
    schema = rows.schema
    _write(rows, folder)
    written = loader.spark.read.schema(schema).parquet(folder)
    if seq is not None:
        unnumbered = {r[FILE]: r["count"] for r in written.where(FILLED).groupBy(FILE).count().collect()}
        for f in files:
            f.sequence, f.unnumbered = seq, unnumbered.get(f.place, 0)
    for f in files:
        f.segment = f"{folder}/{FILE}={f.place}" if f.run.accepted else None
    return _NewRows(folder, written)


def _write(rows: DataFrame, folder: str) -> None:
    # Small files' rows share tasks, and a large file's are split over several.
    rows.hint("rebalance", FILE).write.partitionBy(FILE).parquet(folder)


def _late(live: list[FileLoad]) -> dict[int, int]:
    """How many numbers each file's rows are ahead, as earlier files failed and used none."""
    unused: dict[str, int] = {}
    out = {}
    for f in live:
        if f.unnumbered and unused.get(f.table):
            out[f.place] = unused[f.table]
        if f.run.status == "failed":
            unused[f.table] = unused.get(f.table, 0) + f.unnumbered
    return out


def _renumbered(loader: Loader, table: str, rows: DataFrame, late: dict[int, int]) -> DataFrame:
    seq = loader.sequences.get(table)
    if seq is None or not late:
        return rows
    ahead = F.coalesce(F.create_map(*[F.lit(x) for item in late.items() for x in item])[F.col(FILE)], F.lit(0))
    value = F.when(F.col(FILLED), F.col(seq.column) - ahead * seq.increment).otherwise(F.col(seq.column))
    return rows.withColumn(seq.column, value.cast(rows.schema[seq.column].dataType))


def _write_renumbered(loader: Loader, new: dict[str, _NewRows], live: list[FileLoad], late: dict[int, int]) -> None:
    """Write the rows of files that load again where their numbers have moved."""
    for table, n in new.items():
        moved = [f for f in live if f.table == table and f.run.status == "loaded" and f.place in late]
        if moved:
            folder = loader.state.segment_path(table)
            _write(_renumbered(loader, table, n.rows.where(F.col(FILE).isin([f.place for f in moved])), late), folder)
            for f in moved:
                f.segment = f"{folder}/{FILE}={f.place}"


def _numbers_matter(loader: Loader, new: dict[str, _NewRows], live: list[FileLoad]) -> bool:
    """Whether a constraint could judge a row differently if it got another number of its sequence."""
    snap = loader.state.current()
    for table, n in new.items():
        seq = loader.sequences.get(table)
        count = sum(f.unnumbered for f in live if f.table == table)
        if seq is None or not count:
            continue
        for c in (c for c in loader.constraints if c.enabled):
            parent = primary_key(loader.constraints, table) if c.kind == "R" and c.parent == table else None
            plain = " ".join((c.condition or "").lower().split())
            if parent and seq.column in parent.columns or c.table == table and c.kind == "R" and seq.column in c.columns:
                return True
            if c.table == table and seq.column in plain and plain != f"{seq.column} is not null":
                return True
        ends = sorted((snap.sequences[seq.name] + seq.increment, snap.sequences[seq.name] + count * seq.increment))
        given = n.rows.where(~F.col(FILLED)).select(seq.column).unionByName(loader.existing(table, snap).select(seq.column))
        if not given.where(F.col(seq.column).between(*ends)).isEmpty():
            return True
    return False


def _conflicts(loader: Loader, new: dict[str, _NewRows], live: list[FileLoad], late: dict[int, int]) -> list:
    """What the constraints say about the files, as a few rows per file and constraint.

    ``others`` is NULL where a file breaks the rule whatever else is loaded.  Else it names
    files: with ``needed`` one of them must have been loaded before, without it none may.
    """
    snap = loader.state.current()

    def rows(table: str) -> DataFrame:
        columns = [FILE, *loader.schemas[table].names]
        old = loader.existing(table, snap).withColumn(FILE, F.lit(0)).select(*columns)
        return old.unionByName(_renumbered(loader, table, new[table].rows, late).select(*columns)) if table in new else old

    parts = []
    for table in sorted({f.table for f in live}):
        candidate = rows(table)
        for c in loader.enabled(table):
            if c.kind in ("P", "U"):
                parts += _key_conflicts(candidate, c)
            elif c.kind == "C":
                parts.append(_alone(candidate.where(~F.coalesce(F.expr(c.condition), F.lit(True))), c))
            elif c.kind == "R":
                pk = primary_key(loader.constraints, c.parent) if c.parent else None
                keyed = candidate.where(~any_null(c.columns))
                parts.append(_missing_parents(keyed, rows(c.parent), c, pk.columns) if pk and c.parent in loader.schemas else _alone(keyed, c))
    return _union(parts).collect() if parts else []


def _alone(broken: DataFrame, c: Constraint) -> DataFrame:
    return broken.select(F.lit(c.name).alias("rule"), F.col(FILE).alias("file"), F.lit(None).cast("array<int>").alias("others"), F.lit(False).alias("needed")).distinct()


def _key_conflicts(candidate: DataFrame, c: Constraint) -> list[DataFrame]:
    """Files that repeat a key themselves, and files whose keys earlier files hold."""
    keys = list(c.columns)
    per_file = candidate.where(~all_null(c.columns)).groupBy(*keys, FILE).agg((F.count(F.lit(1)) > 1).alias("twice"))
    holders = per_file.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(FILE, "twice"))).alias("held"))
    # Many keys have the same holders, which are compared once.
    shared = holders.where((F.size("held") > 1) | F.col("held")[0]["twice"]).select("held").distinct()
    one = shared.select("held", F.explode("held").alias("one")).select("held", "one.*")
    twice = _alone(one.where("twice"), c)
    earlier = F.filter(F.col("held")[FILE], lambda x: x < F.col(FILE))
    pairs = one.select(F.col(FILE).alias("file"), F.explode(earlier).alias("other")).groupBy("file").agg(F.collect_set("other").alias("others"))
    found = [twice, pairs.select(F.lit(c.name).alias("rule"), "file", "others", F.lit(False).alias("needed"))]
    return found + ([_alone(candidate.where(any_null(c.columns)), c)] if c.kind == "P" else [])


def _missing_parents(keyed: DataFrame, parent: DataFrame, c: Constraint, parent_key: tuple[str, ...]) -> DataFrame:
    """For child keys that the parent table lacks so far, the files that bring them, if any."""
    fk = list(c.columns)
    children = keyed.select(*fk, F.col(FILE).alias("file")).distinct()
    parents = parent.select(FILE, *[F.col(p).alias(k) for p, k in zip(parent_key, fk)]).where(~any_null(c.columns))
    bringing = parents.groupBy(*fk).agg(F.sort_array(F.collect_set(FILE)).alias("others"))
    others = F.coalesce("others", F.array().cast("array<int>"))
    open_keys = children.join(bringing, fk, "left").select(F.lit(c.name).alias("rule"), "file", others.alias("others"), F.lit(True).alias("needed"))
    return open_keys.where(~F.array_contains("others", 0)).distinct()


def _decide(loader: Loader, live: list[FileLoad], conflicts: list) -> None:
    """Walk over the files in order: each loads unless it breaks a constraint with what loaded before."""
    facts: dict[tuple[str, int], list] = {}
    for r in conflicts:
        facts.setdefault((r["rule"], r["file"]), []).append((None if r["others"] is None else frozenset(r["others"]), r["needed"]))
    loaded = {0}

    def broken(rule: str, file: int) -> bool:
        return any(others is None or needed == loaded.isdisjoint(others) for others, needed in facts.get((rule, file), ()))

    rules = {t: sorted(c.name for c in loader.enabled(t)) for t in {f.table for f in live}}
    for f in live:
        # Rows that the target held from the start are checked again with every file.
        f.run.error = next((c for c in rules[f.table] if broken(c, 0) or broken(c, f.place)), None)
        f.run.status = "failed" if f.run.error else "loaded"
        if not f.run.error:
            loaded.add(f.place)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
