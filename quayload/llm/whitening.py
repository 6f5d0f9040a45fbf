"""Whitens embeddings with the leading eigenvectors of their covariance.

The eigenvectors come from a Chebyshev-filtered subspace iteration.  A block of
vectors is multiplied by the covariance in distributed passes over the centred
rows, never forming the covariance itself.  The passes follow the Chebyshev
recurrence, which keeps directions below a cut small and lets those above it
grow.  QR and a Rayleigh-Ritz step then give the next estimates, until the
residuals certify the wanted ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayload.llm.work import saved

# Entries become whole numbers: so many steps to 1, from an origin that keeps them positive.
SCALE, ORIGIN = 1024, 100_000
# Entries beyond this would leave the range in which doubles hold whole numbers.
_LARGEST = 2.0**52 / SCALE
# Vectors iterated besides the wanted ones; the more, the fewer passes.
_GUARD = 24
# A pass may enlarge the leading direction at most so much against the last wanted one.
_SPREAD = 1e9
_DEGREE = 12
_LANCZOS = 10
# Residual over the largest eigenvalue: reached at first, and given up for once it no longer falls.
_CERTIFIED, _ACCEPTED = 2e-15, 1e-11
_ROUNDS = 60
_BLOCK = 1 << 14


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector: the fit list's size and sums, components as columns, their variances and the total one."""

    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    total: float


def usable_vectors(df: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector has only finite entries, with it as whole numbers in ``x``.

    Null vectors, empty ones, those with null or non-finite entries or entries
    beyond 4e12, and those of another than the most frequent length are left out.
    """
    entries = F.col(vector).cast("array<double>")
    good = df.where(F.coalesce((F.size(vector) > 0) & F.forall(entries, lambda c: F.coalesce(F.abs(c) < _LARGEST, F.lit(False))), F.lit(False)))
    lengths = good.groupBy(F.size(vector).alias("d")).count().orderBy(F.desc("count"), "d").first()
    d = lengths["d"] if lengths else 0
    return good.where(F.size(vector) == d).withColumn("x", F.transform(entries, lambda c: F.floor(c * SCALE) + ORIGIN))


def _matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The whole numbers of ``x`` as matrices of at most ``_BLOCK`` rows."""
    for b in batches:
        column = b.column(b.schema.get_field_index("x"))
        for at in range(0, len(column), _BLOCK):
            part = column.slice(at, _BLOCK)
            yield part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)


def _summed(df: DataFrame, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The sum of ``part`` over all rows' matrices; tasks sum their own rows, Spark adds those sums."""

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for x in _matrices(batches):
            total += part(x)
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["place", "value"])

    out = np.zeros(shape[0] * shape[1])
    for r in df.select("x").mapInArrow(sums, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).collect():
        out[r["place"]] = r["value"]
    return out.reshape(shape)


def fit_whitening(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """The leading ``components`` of the covariance of ``x``, or None without rows.

    The covariance is centred before multiplying and divided by the number of
    rows.  Components without variance are left out.  ``vectors`` is read once
    for every pass, so it should be a written table.
    """
    size = vectors.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("x")).alias("d")).first()
    n, d = size["n"], size["d"]
    if not n:
        return None
    places = vectors.select(F.posexplode("x").alias("place", "value")).groupBy("place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("s"))
    sums = tuple(int(r["s"]) for r in places.orderBy("place").collect())
    mean = np.array([s / n for s in sums])

    def times(q: np.ndarray) -> np.ndarray:
        """The covariance times ``q``, in one pass over the rows."""
        return _summed(vectors, lambda x: (x - mean).T @ ((x - mean) @ q), q.shape) / n

    total = float(_summed(vectors, lambda x: np.square(x - mean).sum(0, keepdims=True), (1, d)).sum() / n)
    k = min(d, components + _GUARD)
    wanted = min(components, d)
    q = np.linalg.qr(np.random.default_rng(11).standard_normal((d, k)))[0]
    floor = _spectrum_floor(times, d) if k < d else 0.0
    least = math.inf
    for _ in range(_ROUNDS):
        vq = times(q)
        values, turn = np.linalg.eigh((q.T @ vq + vq.T @ q) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, vq = q @ turn, vq @ turn
        top = max(values[0], 0.0)
        residual = float(np.linalg.norm(vq - q * values, axis=0)[:wanted].max()) / top if top else 0.0
        if residual <= _CERTIFIED or (residual <= _ACCEPTED and residual > least / 2):
            break
        least = min(least, residual)
        q = _filtered(times, q, vq, values, wanted, floor)
    else:
        raise ArithmeticError(f"eigenvectors not certified: a residual of {residual:.1e} remains")
    kept = values[:wanted] > 1e-13 * top
    return Whitening(n, sums, q[:, :wanted][:, kept], values[:wanted][kept], total)


def _spectrum_floor(times: Callable, d: int) -> float:
    """A value below the covariance's eigenvalues, from a few Lanczos steps and their residual."""
    basis = np.random.default_rng(12).standard_normal((d, 1))
    basis /= np.linalg.norm(basis)
    diagonal, beside = [], []
    for _ in range(min(_LANCZOS, d)):
        v = times(basis[:, -1:])
        diagonal.append(float(basis[:, -1] @ v[:, 0]))
        for _ in range(2):
            v -= basis @ (basis.T @ v)
        beside.append(float(np.linalg.norm(v)))
        if beside[-1] <= 1e-12 * abs(diagonal[0]):
            break
        basis = np.hstack([basis, v / beside[-1]])
    between = np.diag(beside[:-1], 1)
    return max(0.0, float(np.linalg.eigvalsh(np.diag(diagonal) + between + between.T)[0]) - beside[-1])


def _filtered(times: Callable, q: np.ndarray, vq: np.ndarray, values: np.ndarray, wanted: int, floor: float) -> np.ndarray:
    """An orthonormal block after damping what lies between ``floor`` and the block's last eigenvalue."""
    if len(q) == q.shape[1]:
        return np.linalg.qr(q)[0]
    cut = max(values[-1], 1e-12 * values[0])
    floor = min(floor, 0.9 * cut)
    centre, half = (cut + floor) / 2, (cut - floor) / 2
    first, last = (math.acosh(max((v - centre) / half, 1.0)) for v in (values[0], values[wanted - 1]))
    degree = int(min(_DEGREE, max(2, math.log(_SPREAD) / max(first - last, 1e-9))))
    before, now = q, (vq - centre * q) / half
    for _ in range(degree - 1):
        before, now = now, 2 * (times(now) - centre * now) / half - before
        size = np.abs(now).max()
        before, now = before / size, now / size
    return np.linalg.qr(now)[0]


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """The rows of :func:`usable_vectors` with their whitened coordinates.

    Adds ``whitened`` (an array, one entry per component) and ``deviation``: the
    exact sum over dimensions of (n x - S) squared, null beyond 64 bits.
    """
    n, sums = fitted.n, np.array(fitted.sums, object)
    mean = np.array([s / n for s in fitted.sums])
    project = fitted.components / np.sqrt(fitted.variances)
    largest = math.isqrt((2**63 - 1) // max(len(sums), 1))

    def deviations(x: np.ndarray) -> list[int | None]:
        if n * max(int(x.max()), -int(x.min())) < 2**62 and max(map(abs, fitted.sums)) < 2**62:
            off = x * n - sums.astype(np.int64)
            if max(int(off.max()), -int(off.min())) <= largest:
                return np.square(off).sum(1).tolist()
        exact = np.square(x.astype(object) * n - sums).sum(1)
        return [v if v < 2**63 else None for v in exact]

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, _BLOCK):
                part = b.slice(at, _BLOCK)
                x = next(_matrices([part]))
                coordinates = (x - mean) @ project
                lists = pa.ListArray.from_arrays(np.arange(0, coordinates.size + 1, project.shape[1] or 1, np.int32) if project.shape[1] else np.zeros(len(x) + 1, np.int32), coordinates.ravel())
                yield pa.RecordBatch.from_arrays([*part.columns, lists, pa.array(deviations(x), pa.int64())], [*part.schema.names, "whitened", "deviation"])

    others = [c for c in vectors.columns if c not in ("whitened", "deviation")]
    kinds = ", ".join(f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in others)
    return vectors.select(others).mapInArrow(apply, f"{kinds}, whitened array<double>, deviation bigint")


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of the whitened coordinates is from the identity, at most."""
    n = whitened.count()
    if not n or not components:
        return 0.0
    rows = whitened.select(F.col("whitened").alias("x"))
    mean = _summed(rows, lambda w: w.sum(0, keepdims=True), (1, components)) / n
    covariance = _summed(rows, lambda w: (w - mean).T @ (w - mean), (components, components)) / n
    return float(np.abs(covariance - np.eye(components)).max())


def whitened_components(df: DataFrame, id_col: str = "vec_id", vector: str = "embedding", components: int = 8) -> DataFrame:
    """One row per usable vector and component, with figures that certify the fit.

    Columns: the id, ``component`` (from 1, by falling variance), ``n``,
    ``deviation``, ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error``.  Repeated rows count and come out as often
    as they occur; no usable vector, or vectors without variance, give no rows.
    """
    vectors = saved(usable_vectors(df, vector).select(F.col(id_col).alias("id"), "x"), "vectors")
    fitted = fit_whitening(vectors, components)
    kind = df.schema[id_col].dataType.simpleString()
    if fitted is None or not len(fitted.variances):
        return df.sparkSession.createDataFrame([], f"`{id_col}` {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    rows = saved(whiten(vectors, fitted).drop("x"), "whitened")
    error = identity_error(rows, len(fitted.variances))
    shares = F.array(*[F.lit(float(v / fitted.total)) for v in fitted.variances])
    return rows.select("id", "deviation", F.posexplode("whitened").alias("place", "value")).select(
        F.col("id").alias(id_col),
        (F.col("place") + 1).cast("int").alias("component"),
        F.lit(fitted.n).cast("bigint").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
