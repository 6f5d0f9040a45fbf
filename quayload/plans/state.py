"""Durable state of a load target: published tables, sequences, loaded files.

Parquet has no transactions, so publishing works by versions.  Each table is
a list of Parquet segments; a load writes its new rows as a fresh segment and
then commits a new *state version* that lists it.  A version is one small
JSON file, ``<root>/_state/version=N/entries.json``, which appears whole or not
at all; until then readers see the previous version, so a crash never leaves
a half-published table, and a segment that no version lists is ignored.

Entries are deltas: a version records only the tables, sequences and files
that changed.  Every ``SUMMARY_VERSIONS`` versions the whole state is written to
``<root>/_summary``, so reading it takes the last summary and the few versions
after it, however many there are.  One writer at a time is assumed.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_ENTRY_SCHEMA = "kind string, name string, paths array<string>, number bigint, payload string"
SUMMARY_VERSIONS = 50


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    return folder.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run, inside the shared checkpoint folder."""
    return f"{shared_folder(spark)}/quayload/{label}-{uuid.uuid4().hex[:12]}"


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file so that readers see all of it or nothing."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark._jsc.hadoopConfiguration())
    # Spark ignores files whose names begin with an underscore.
    part = spark._jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_{uuid.uuid4().hex}")
    out = fs.create(part)
    try:
        out.write(text.encode("utf-8"))
    finally:
        out.close()
    if not fs.rename(part, target):
        raise OSError(f"{path} could not be written")


def read_small_file(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None if there is no such file."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(target):
        return None
    source = fs.open(target)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


@dataclass
class Snapshot:
    version: int
    tables: dict[str, list[str]] = field(default_factory=dict)
    sequences: dict[str, int] = field(default_factory=dict)
    files: dict[str, dict] = field(default_factory=dict)
    schemas: dict[str, StructType] = field(default_factory=dict)


def _copy(snap: Snapshot) -> Snapshot:
    return Snapshot(
        snap.version,
        {k: list(v) for k, v in snap.tables.items()},
        dict(snap.sequences),
        dict(snap.files),
        dict(snap.schemas),
    )


def _entries(tables: dict, sequences: dict, files: dict, schemas: dict, segments: dict) -> str:
    """Changes of a state as JSON lines."""
    rows = [{"kind": "table", "name": n, "paths": list(p)} for n, p in tables.items()]
    rows += [{"kind": "segments", "name": n, "paths": list(p)} for n, p in segments.items()]
    rows += [{"kind": "sequence", "name": n, "number": int(v)} for n, v in sequences.items()]
    rows += [{"kind": "file", "name": n, "payload": json.dumps(v, default=str, sort_keys=True)} for n, v in files.items()]
    rows += [{"kind": "schema", "name": n, "payload": s.json()} for n, s in schemas.items()]
    return "".join(json.dumps(r) + "\n" for r in rows)


def _apply(snap: Snapshot, text: str) -> None:
    for e in map(json.loads, text.splitlines()):
        name = e["name"]
        if e["kind"] == "table":
            snap.tables[name] = e["paths"]
        elif e["kind"] == "segments":
            snap.tables[name] = snap.tables.get(name, []) + e["paths"]
        elif e["kind"] == "sequence":
            snap.sequences[name] = e["number"]
        elif e["kind"] == "file":
            snap.files[name] = json.loads(e["payload"])
        elif e["kind"] == "schema":
            snap.schemas[name] = StructType.fromJson(json.loads(e["payload"]))


class LoadState:
    """Versioned state kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cached: Snapshot | None = None

    @property
    def state_dir(self) -> str:
        return f"{self.root}/_state"

    def segment_path(self, table: str) -> str:
        return f"{self.root}/tables/{table}/seg-{uuid.uuid4().hex}"

    def current(self) -> Snapshot:
        """The latest committed state.

        A state object remembers what it last read or committed: with one
        writer at a time nothing else changes the state in between.
        """
        if self._cached is None:
            self._cached = self._read()
        return _copy(self._cached)

    def _version_path(self, version: int) -> str:
        return f"{self.state_dir}/version={version}/entries.json"

    def _summary_path(self, number: int) -> str:
        return f"{self.root}/_summary/{number}.json"

    def _read(self) -> Snapshot:
        snap = Snapshot(version=-1)
        # Summary n holds the versions below (n + 1) * SUMMARY_VERSIONS.
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_summary")
        fs = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        numbers = [int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith((".", "_"))]
        if numbers:
            _apply(snap, read_small_file(self.spark, self._summary_path(max(numbers))))
            snap.version = (max(numbers) + 1) * SUMMARY_VERSIONS - 1
        while (text := read_small_file(self.spark, self._version_path(snap.version + 1))) is not None:
            _apply(snap, text)
            snap.version += 1
        return snap

    def commit(
        self,
        tables: dict[str, list[str]] | None = None,
        sequences: dict[str, int] | None = None,
        files: dict[str, dict] | None = None,
        schemas: dict[str, StructType] | None = None,
        segments: dict[str, list[str]] | None = None,
    ) -> int:
        """Write the next version holding the given changes; returns its number.

        ``tables`` replaces a table's list of segments, ``segments`` adds to it.
        """
        snap = self.current()
        text = _entries(tables or {}, sequences or {}, files or {}, schemas or {}, segments or {})
        if not text:
            return snap.version
        snap.version += 1
        write_small_file(self.spark, self._version_path(snap.version), text)
        _apply(snap, text)
        self._cached = snap
        number, place = divmod(snap.version, SUMMARY_VERSIONS)
        if place == SUMMARY_VERSIONS - 1:
            write_small_file(self.spark, self._summary_path(number), _entries(snap.tables, snap.sequences, snap.files, snap.schemas, {}))
        return snap.version

    def recorded_at(self, kind: str) -> DataFrame:
        """When each entry of a kind was first recorded: ``name``, ``finished_at``."""
        written = F.col("_metadata.file_modification_time")
        entries = self.spark.read.schema(_ENTRY_SCHEMA).json(self.state_dir).where(F.col("kind") == kind)
        return entries.select("name", written.alias("at")).groupBy("name").agg(F.min("at").alias("finished_at"))

    def initialize(self, tables: dict[str, list[str]], sequences: dict[str, int], schemas: dict[str, StructType]) -> Snapshot:
        """Record the starting tables and sequences unless state already exists, and columns not yet known."""
        snap = self.current()
        new = {name: schema for name, schema in schemas.items() if name not in snap.schemas}
        if snap.version < 0:
            self.commit(tables=tables, sequences=sequences, schemas=new)
        elif new:
            self.commit(schemas=new)
        return self.current()

    def read_table(self, name: str, schema: StructType, snap: Snapshot | None = None) -> DataFrame:
        """The published rows of ``name`` with exactly ``schema``'s columns."""
        snap = snap or self.current()
        paths = snap.tables.get(name, [])
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The rows of ``name`` as last published under the state folder ``root``.

    Needs no loader: the state names the table's segments and its columns.
    """
    state = LoadState(spark, root)
    snap = state.current()
    if name not in snap.schemas:
        raise ValueError(f"no table {name!r} is published under {root}")
    return state.read_table(name, snap.schemas[name], snap)
