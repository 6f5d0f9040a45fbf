"""Loading a folder of CSV files into targets described by Spark schemas.

For targets that have no catalog rows: the schema gives each column's type
(see :func:`quayload.spec.spec_from_schema`) and the caller declares the
constraints.  The folder holds ``<name>.csv`` files or folders of part files,
as Spark's CSV writer produces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayload.operators.constraints import Constraint
from quayload.plans.load import LoadInputs, Loader, TableRun
from quayload.sources.lines import materialize_lines, read_load_directory
from quayload.spec import TableSpec, spec_from_schema


def folder_loader(
    spark: SparkSession,
    folder: str,
    schemas: dict[str, StructType],
    work_dir: str,
    constraints: list[Constraint] | None = None,
    strict: bool = False,
    specs: dict[str, TableSpec] | None = None,
    **settings,
) -> Loader:
    """A loader for the CSV files in ``folder`` into empty targets of the given schemas.

    The folder's lines are read once with their line numbers and written to
    ``work_dir`` so every later step sees the same numbering.  ``specs`` replaces the
    specifications that the schemas give, and ``settings`` go to the loader: a date
    mask, hooks, scripts, or the cap of large objects.
    """
    lines = materialize_lines(read_load_directory(spark, folder), f"{work_dir.rstrip('/')}/lines")
    specs = specs or {name: spec_from_schema(name, schema) for name, schema in schemas.items()}
    inputs = LoadInputs(lines=lines, table_columns=None, table_constraints=None, key_sequences=None, targets={})
    return Loader(spark, inputs, work_dir, specs=specs, constraints=constraints or [], sequences=False, strict=strict, **settings)


def load_folder(
    spark: SparkSession,
    folder: str,
    schemas: dict[str, StructType],
    work_dir: str,
    constraints: list[Constraint] | None = None,
    phased: bool = False,
    **settings,
) -> tuple[Loader, list[TableRun]]:
    """Load every ``<name>.csv`` of ``folder`` table by table, or phase by phase."""
    ld = folder_loader(spark, folder, schemas, work_dir, constraints, **settings)
    runs = ld.load_tables_phased() if phased else ld.load_tables()
    return ld, runs


def published(ld: Loader, name: str) -> DataFrame:
    """The rows of ``name`` as the loader's state now publishes them."""
    return ld.existing(name, ld.state.current())
