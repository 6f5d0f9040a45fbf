"""Directory loads: stage, quarantine, append, number keys, validate, publish.

A :class:`Loader` loads the CSV tables of a *lines* DataFrame (see
:mod:`quayload.operators.scan`) into existing targets kept in a
:class:`~quayload.plans.state.LoadState`.  Per table it

1. stages the lines (one narrow pass) and writes them once as Parquet, since
   rejects, the audit and the candidate all read them;
2. writes the rejects with their reasons, a bad file of raw lines and the
   audit;
3. widens the accepted rows to the target row and runs the table's hook
   (numbering NULL keys from its sequence) on the candidate, that is the
   existing rows plus the new ones, and writes the new rows as a segment;
4. checks every enabled constraint on the whole candidate;
5. publishes the segment and the advanced sequence by committing a new state
   version, or leaves the target unchanged.

:meth:`Loader.load_tables` does this one table at a time in name order;
:meth:`Loader.load_tables_phased` runs each step for every table before the
next and publishes all tables or none.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from threading import Lock
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayload.functions.convert import DEFAULT_DATE_MASK, LOB_STAGING_BYTES
from quayload.operators.constraints import Constraint, collect_constraints, primary_key, violation_counts
from quayload.operators.scan import DEFAULT_ROOT, Binding, collect_bindings, records
from quayload.operators.stage import spec_schema, stage, widen
from quayload.operators.transform import fill_sequence
from quayload.plans.scripts import CHANGED, Script
from quayload.plans.state import LoadState, Snapshot
from quayload.spec import TableSpec, collect_specs

RESULT_SCHEMA = "table_name string, status string, rows_read bigint, rows_rejected bigint, rows_loaded bigint, error string"
REJECT_COLUMNS = ("file_path", "line_no", "table_name", "raw", "column_name", "reason")
PROVENANCE = ("_source", "_line_no")
# Marks rows whose key a sequence hook numbered.
FILLED = "_filled"
# Tables whose independent steps (staging, candidates, validation) run as
# concurrent Spark jobs, so that small tables do not leave the cluster idle.
TABLE_THREADS = 4


def apply_hook(spark: SparkSession, hook, table: str, candidate: DataFrame) -> DataFrame:
    """Run a post-load hook over a whole candidate table.

    ``hook`` is a ``DataFrame -> DataFrame`` function, or the text of one
    Spark SQL query that reads the candidate as the temporary view
    ``<table>`` (it may read other tables too).  The result must keep every
    column of the candidate; provenance columns it drops come back as NULL.
    """
    if callable(hook):
        out = hook(candidate)
    else:
        candidate.createOrReplaceTempView(table)
        out = spark.sql(str(hook))
    missing = [c for c in candidate.columns if c not in out.columns and not c.startswith("_")]
    if missing:
        raise ValueError(f"hook of {table} dropped columns {missing}")
    return out.select(
        *[
            (F.col(c) if c in out.columns else F.lit(None)).cast(candidate.schema[c].dataType).alias(c)
            for c in candidate.columns
        ]
    )


@dataclass(frozen=True)
class Sequence:
    name: str
    table: str
    column: str
    increment: int


@dataclass
class LoadInputs:
    """Everything a load reads: the lines, the catalog and the existing targets."""

    lines: DataFrame
    table_columns: DataFrame
    table_constraints: DataFrame
    key_sequences: DataFrame
    targets: dict[str, str]
    root: str = DEFAULT_ROOT


def target_schemas(spark: SparkSession, specs: dict[str, TableSpec], targets: dict[str, str]) -> dict[str, StructType]:
    """Columns of every target: those of its existing rows, else the catalog's."""
    return {name: spark.read.parquet(targets[name]).schema if name in targets else spec_schema(spec.columns) for name, spec in specs.items()}


@dataclass
class TableRun:
    """Progress of one table through a load."""

    name: str
    rows_read: int = 0
    rows_rejected: int = 0
    accepted: int = 0
    status: str | None = None
    error: str | None = None
    staged: DataFrame | None = None
    conversion_errors: int = 0
    first_conversion: str | None = None
    segment: str | None = None
    rewrite: bool = False
    new_rows: DataFrame | None = None
    # Each sequence's last value handed out to this table, if any.
    drawn: dict[str, int] = field(default_factory=dict)
    script_ran: bool = False
    rows_changed: int = 0
    violations: dict[str, int] = field(default_factory=dict)

    def row(self) -> tuple:
        loaded = self.accepted if self.status in ("loaded", "would_load") else 0
        return (self.name, self.status, int(self.rows_read), int(self.rows_rejected), int(loaded), self.error)


class Loader:
    """Loads CSV tables from a lines DataFrame into versioned targets.

    ``work_dir`` receives staging files, rejects, bad files, the audit and the
    published segments; the state lives in ``work_dir/warehouse`` unless a
    ``state`` is given (to continue from an earlier load).  With ``scripts``, each
    table's script (see :mod:`quayload.plans.scripts`) is its only hook, and
    nothing else numbers its keys.  ``lob_bytes`` caps large texts and binaries, and
    None lifts the cap.  ``schemas`` are the targets' columns (see
    :func:`target_schemas`) where a caller has read them already.
    """

    def __init__(
        self,
        spark: SparkSession,
        inputs: LoadInputs,
        work_dir: str,
        state: LoadState | None = None,
        date_mask: str = DEFAULT_DATE_MASK,
        strict: bool = False,
        hooks: dict | None = None,
        specs: dict[str, TableSpec] | None = None,
        constraints: list[Constraint] | None = None,
        sequences: bool = True,
        scripts: dict[str, Script] | None = None,
        lob_bytes: int | None = LOB_STAGING_BYTES,
        schemas: dict[str, StructType] | None = None,
    ):
        self.spark = spark
        self.inputs = inputs
        self.work_dir = work_dir.rstrip("/")
        self.date_mask = date_mask
        self.lob_bytes = lob_bytes
        self.strict = strict
        self.specs: dict[str, TableSpec] = specs if specs is not None else collect_specs(inputs.table_columns)
        self.bindings: dict[str, Binding] = collect_bindings(inputs.lines, self.specs, inputs.root)
        self.constraints: list[Constraint] = (
            constraints if constraints is not None else collect_constraints(inputs.table_constraints)
        )
        seq_rows = inputs.key_sequences.collect() if (sequences and inputs.key_sequences is not None) else []
        self.sequences: dict[str, Sequence] = {
            r["table_name"].lower(): Sequence(r["sequence_name"], r["table_name"].lower(), r["column_name"].lower(), int(r["increment_by"]))
            for r in seq_rows
        }
        self.steps = {s.name.upper(): (s.name, s.increment) for s in self.sequences.values()}
        self.scripts = scripts
        # Scripts of several tables may draw from one sequence at the same time.
        self._handed_out: dict[str, int] = {}
        self._drawing = Lock()
        start_numbers = {r["sequence_name"]: int(r["last_number"]) for r in seq_rows}
        self.state = state or LoadState(spark, f"{self.work_dir}/warehouse")
        self.schemas: dict[str, StructType] = schemas if schemas is not None else target_schemas(spark, self.specs, inputs.targets)
        self.state.initialize({t: [p] for t, p in inputs.targets.items()}, start_numbers, self.schemas)
        self.hooks = hooks or {}
        # Set when this load stands for one source file of a file stream.
        self.file_key: str | None = None
        self.file_arrived = None
        self.file_facts: dict = {}

    # ------------------------------------------------------------ helpers

    def line_counts(self, names: list[str]) -> dict[str, int]:
        """Non-empty data lines of each of these CSV tables (one small row per table)."""
        recs = records(self.inputs.lines, self.inputs.root).where(~F.col("is_header") & F.col("table_name").isin(names))
        return {r["table_name"]: int(r["count"]) for r in recs.groupBy("table_name").count().collect()}

    def each(self, step: Callable[[TableRun], None], runs: list[TableRun]) -> None:
        """Run ``step`` for every run, a few tables at a time; errors propagate."""
        if len(runs) <= 1:
            for run in runs:
                step(run)
            return
        with ThreadPoolExecutor(max_workers=min(TABLE_THREADS, len(runs))) as pool:
            list(pool.map(step, runs))

    def enabled(self, table: str) -> list[Constraint]:
        return [c for c in self.constraints if c.table == table and c.enabled]

    def existing(self, table: str, snap: Snapshot) -> DataFrame:
        return self.state.read_table(table, self.schemas[table], snap)

    # ------------------------------------------------------------ steps

    def stage_table(self, run: TableRun) -> None:
        """Stage, write the staging Parquet, rejects, bad file and audit.

        The staged rows are scanned twice: once for the rejects and once for
        the audit, one row per outcome, from which the run's counts are read
        back.  The bad file is written from the rejects, not the staged rows.
        """
        b = self.bindings[run.name]
        path = f"{self.work_dir}/staged/{run.name}"
        # Accepted lines have their values in the target's columns; only rejected ones keep their text as well.
        text = {c: F.when(F.col("reject").isNotNull(), F.col(c)) for c in ("raw", "fields")}
        stage(self.inputs.lines, b, self.date_mask, self.inputs.root, self.lob_bytes).withColumns(text).write.mode("overwrite").option("compression", "zstd").parquet(path)
        staged = self.spark.read.parquet(path)
        run.staged = staged
        rejected = staged.where(F.col("tier") == "staging") if self.strict else staged.where(F.col("reject").isNotNull())
        rejects_path = f"{self.work_dir}/rejects/table_name={run.name}"
        rejected.select("file_path", "line_no", "raw", "reject.column_name", "reject.reason").write.mode("overwrite").parquet(rejects_path)
        self.spark.read.parquet(rejects_path).select(F.col("raw").alias("value")).write.mode("overwrite").text(f"{self.work_dir}/bad/{run.name}")
        audit_path = f"{self.work_dir}/audit/table_name={run.name}"
        staged.groupBy(
            F.when(F.col("reject").isNull(), F.lit("accepted")).otherwise(F.col("reject.reason")).alias("outcome")
        ).agg(
            F.count(F.lit(1)).alias("rows"),
            F.max("tier").alias("tier"),
            F.min(F.struct("file_path", "line_no")).alias("first_line"),
        ).write.mode("overwrite").parquet(audit_path)
        outcomes = self.spark.read.parquet(audit_path).collect()
        by_tier = {"staging": 0, "conversion": 0}
        for r in outcomes:
            if r["tier"] in by_tier:
                by_tier[r["tier"]] += int(r["rows"])
        conversions = [r for r in outcomes if r["tier"] == "conversion"]
        run.rows_read = sum(int(r["rows"]) for r in outcomes)
        run.conversion_errors = by_tier["conversion"]
        run.first_conversion = min(conversions, key=lambda r: tuple(r["first_line"]))["outcome"] if conversions else None
        run.rows_rejected = by_tier["staging"] + (0 if self.strict else by_tier["conversion"])
        run.accepted = run.rows_read - by_tier["staging"] - by_tier["conversion"]

    def accepted_rows(self, run: TableRun, extra: tuple[str, ...] = ()) -> DataFrame:
        """Accepted lines widened to the target row, with their provenance.

        ``extra`` names staged columns to keep as well, such as ``arrived_at``.
        """
        b = self.bindings[run.name]
        spec = self.specs[run.name]
        by_name = {c.column_name: c for c in spec.columns}
        acc = run.staged.where(F.col("reject").isNull())
        acc = acc.withColumn("_source", F.col("file_path")).withColumn("_line_no", F.col("line_no"))
        acc = acc.withColumn(FILLED, F.lit(False))
        return widen(acc, b, self.schemas[run.name], by_name, keep=PROVENANCE + (FILLED,) + tuple(extra))

    def build_candidate(self, run: TableRun, snap: Snapshot) -> None:
        """Append, number NULL keys, run the hook and write an unpublished segment.

        Only the new rows are rewritten unless the hook must see the whole
        candidate (a user hook, or existing rows with NULL keys); then the
        segment replaces the table.
        """
        name = run.name
        new = self.accepted_rows(run)
        if self.scripts is not None:
            self.run_script(run, snap, new)
            return
        seq = self.sequences.get(name)
        hook = self.hooks.get(name)
        run.segment = self.state.segment_path(name)
        whole = hook is not None
        if seq is not None and not whole:
            whole = self.existing(name, snap).where(F.col(seq.column).isNull()).limit(1).count() > 0
        base = self.candidate_frame(name, snap, new) if whole else new
        if seq is not None:
            pk = primary_key(self.constraints, name)
            order = list(PROVENANCE) + [c for c in (pk.columns if pk else ()) if c in base.columns]
            start = snap.sequences[seq.name] + seq.increment
            filled = fill_sequence(base.drop(FILLED), seq.column, start, seq.increment, order_by=order, flag=FILLED)
            if filled.used:
                run.drawn[seq.name] = filled.last
            base = filled.df.select(*base.columns)
        if hook is not None:
            base = apply_hook(self.spark, hook, name, base)
        base.write.mode("overwrite").parquet(run.segment)
        run.rewrite = whole
        run.new_rows = self.spark.read.parquet(run.segment)

    def run_script(self, run: TableRun, snap: Snapshot, new: DataFrame) -> None:
        """Write the segment that a table's script leaves, or only the new rows without one."""
        script = self.scripts.get(run.name)
        run.segment = self.state.segment_path(run.name)
        base = new

        def draw(sequence: str, count: int) -> tuple[int, int]:
            if sequence not in self.steps:
                raise ValueError(f"the script of {run.name} names an unknown sequence {sequence}")
            name, step = self.steps[sequence]
            with self._drawing:
                first = self._handed_out.get(name, snap.sequences[name]) + step
                if count:
                    self._handed_out[name] = run.drawn[name] = first + (count - 1) * step
            return first, step

        if script is not None:
            pk = primary_key(self.constraints, run.name)
            order = list(PROVENANCE) + [c for c in (pk.columns if pk else ()) if c in self.schemas[run.name].names]
            base = script.run(self.candidate_frame(run.name, snap, new), order, draw)
            run.script_ran = run.rewrite = True
        base.write.mode("overwrite").parquet(run.segment)
        run.new_rows = self.spark.read.parquet(run.segment)
        if script is not None:
            run.rows_changed = run.new_rows.where(CHANGED).count()
            run.new_rows = run.new_rows.drop(CHANGED)

    def candidate_frame(self, name: str, snap: Snapshot, new: DataFrame) -> DataFrame:
        old = self.existing(name, snap).select(
            F.lit("target").alias("_source"),
            F.lit(0).alias("_line_no"),
            F.lit(False).alias(FILLED),
            *[F.col(c) for c in self.schemas[name].names],
        )
        return old.unionByName(new.select(*PROVENANCE, FILLED, *self.schemas[name].names))

    def candidate(self, run: TableRun, snap: Snapshot) -> DataFrame:
        """Whole candidate after the hook: existing rows plus the new segment."""
        if run.rewrite:
            return run.new_rows
        return self.candidate_frame(run.name, snap, run.new_rows)

    def candidates(self, names: list[str] | None = None) -> dict[str, DataFrame]:
        """Whole candidates (after hooks) of every table that binds, unpublished.

        Columns: ``_source`` (``target`` or the file), ``_line_no`` (0 for
        existing rows), ``_filled`` and the target columns.
        """
        runs = self._runs(names)
        snap = self.state.current()
        self.last_runs = runs
        live = [r for r in runs if r.status != "skipped"]

        def prepare(run: TableRun) -> None:
            self.stage_table(run)
            self.build_candidate(run, snap)

        self.each(prepare, live)
        return {run.name: self.candidate(run, snap) for run in live}

    def stage_all(self, names: list[str] | None = None) -> list[TableRun]:
        """Stage every table that binds, writing rejects, bad files and audits."""
        runs = self._runs(names)
        self.each(self.stage_table, [r for r in runs if r.status != "skipped"])
        return runs

    def rejects(self) -> DataFrame:
        """Rejected lines written by the staging step, with their reasons."""
        return self.spark.read.parquet(f"{self.work_dir}/rejects").select(*REJECT_COLUMNS)

    def audit(self) -> DataFrame:
        """The load audit written by the staging step: rows per table and outcome."""
        return self.spark.read.parquet(f"{self.work_dir}/audit").select("table_name", "outcome", "rows")

    def validate(self, run: TableRun, snap: Snapshot, parents: dict[str, DataFrame]) -> None:
        """Count violations of every enabled constraint in one job; fail on any.

        ``parents`` holds parent candidates (phased loads); other parents are
        read as published in ``snap``.
        """
        cand = self.candidate(run, snap)
        rules = self.enabled(run.name)
        parent_rows: dict[str, DataFrame] = {}
        for c in rules:
            if c.kind == "R" and c.parent and c.parent not in parent_rows:
                p = parents.get(c.parent)
                if p is None and c.parent in self.schemas:
                    p = self.existing(c.parent, snap)
                if p is not None:
                    parent_rows[c.parent] = p
        counts = violation_counts({run.name: cand}, rules, self.constraints, parent_rows)
        out = {r["constraint_name"]: int(r["violating_rows"]) for r in counts.collect()} if counts is not None else {}
        run.violations = out
        broken = sorted(k for k, v in out.items() if v > 0)
        if broken:
            run.status, run.error = "failed", broken[0]

    def publish(self, runs: list[TableRun], snap: Snapshot) -> None:
        """Commit the runs' segments and advanced sequences as one new state version.

        When the load stands for one source file (``file_key`` is set), the
        file's result is recorded in the same version, so a file is either
        published and recorded or neither.
        """
        tables, sequences = {}, {}
        for run in runs:
            paths = [run.segment] if run.rewrite else snap.tables.get(run.name, []) + [run.segment]
            tables[run.name] = paths
            for name, last in run.drawn.items():
                # Of several tables' draws the furthest counts, in the sequence's direction.
                step = self.steps[name.upper()][1]
                sequences[name] = last if name not in sequences or (last - sequences[name]) * step > 0 else sequences[name]
        files = None
        if self.file_key is not None:
            files = {self.file_key: {**self.file_facts, "status": "loaded", "arrived_at": self.file_arrived, "rows": [[r.name, "loaded", r.rows_read, r.rows_rejected, r.accepted, None] for r in runs]}}
        self.state.commit(tables=tables, sequences=sequences, files=files)

    # ------------------------------------------------------------ plans

    def _runs(self, names: list[str] | None) -> list[TableRun]:
        runs = [TableRun(n) for n in (sorted(self.bindings) if names is None else names)]
        skipped = [r for r in runs if not self.bindings[r.name].binds or r.name not in self.specs]
        # Staging counts the lines of all other tables.
        counts = self.line_counts([r.name for r in skipped]) if skipped else {}
        for run in skipped:
            run.rows_read = counts.get(run.name, 0)
            run.status, run.error = "skipped", self.bindings[run.name].error or "no_table"
        return runs

    def _prepare(self, run: TableRun, snap: Snapshot) -> bool:
        if run.staged is None:
            self.stage_table(run)
        if self.strict and run.conversion_errors:
            run.status, run.error = "failed", run.first_conversion
            return False
        self.build_candidate(run, snap)
        return True

    def load_tables(self, names: list[str] | None = None, dry_run: bool = False) -> list[TableRun]:
        """Load each table alone, in name order; a failure affects only its table.

        Staging reads only the lines, so all tables are staged first, several
        at a time; appending, validating and publishing then go table by
        table, each against the state the earlier tables left.
        """
        runs = self._runs(names)
        self.each(self.stage_table, [r for r in runs if r.status != "skipped"])
        # What a dry run would have published counts as parent rows of later tables.
        planned: dict[str, DataFrame] = {}
        for run in runs:
            if run.status == "skipped":
                continue
            snap = self.state.current()
            if not self._prepare(run, snap):
                continue
            self.validate(run, snap, parents=planned)
            if run.status is None:
                if dry_run:
                    run.status = "would_load"
                    planned[run.name] = self.candidate(run, snap)
                else:
                    self.publish([run], snap)
                    run.status = "loaded"
        return runs

    def load_tables_phased(self, names: list[str] | None = None) -> list[TableRun]:
        """Stage all, append and hook all, validate all, then publish all or none."""
        runs = self._runs(names)
        snap = self.state.current()
        live = [r for r in runs if r.status != "skipped"]
        self.each(self.stage_table, live)
        for run in live:
            if self.strict and run.conversion_errors:
                run.status, run.error = "failed", run.first_conversion
        live = [r for r in live if r.status is None]
        self.each(lambda run: self.build_candidate(run, snap), live)
        parents = {r.name: self.candidate(r, snap) for r in live}
        self.each(lambda run: self.validate(run, snap, parents), live)
        if any(r.status == "failed" for r in runs):
            for r in live:
                if r.status is None:
                    r.status, r.error = "failed", "blocked"
            return runs
        self.publish(live, snap)
        for r in live:
            r.status = "loaded"
        return runs

    def results(self, runs: list[TableRun]) -> DataFrame:
        return self.spark.createDataFrame([r.row() for r in runs], RESULT_SCHEMA)
