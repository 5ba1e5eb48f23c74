"""Whitening of embeddings: project vectors on their principal components and scale each to unit variance.

Sums and products of the vectors are added up in tasks.  The covariance matrix,
whose size depends on the dimension alone, is then solved once in single
precision, and Ogita-Aishima iterations bring the eigenvectors to full double
precision.  Each iteration is a handful of matrix products, and eigenvalues too
close to be told apart are solved again among themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkit.sources import load_table

# Components returned, those of the largest variance.
COMPONENTS = 32
# Components below this share of the largest variance hold rounding errors only and are left out.
LEAST_SHARE = 1e-12

# Entries are put on a grid of whole numbers, where sums are exact: this many steps to a unit, from this offset.
STEPS, OFFSET = 64, 1_000_000
LARGEST = 2.0**31  # entries of this many steps or more have no place on the grid


@dataclass(frozen=True)
class Whitening:
    """How vectors on the grid become whitened ones."""

    n: int  # vectors fitted
    sums: np.ndarray  # of each dimension, exact
    components: np.ndarray  # unit vectors in columns, by falling variance
    variances: np.ndarray
    total: float  # variance of all dimensions

    def distances(self, x: np.ndarray) -> np.ndarray:
        """``n`` times the distance of each entry from its dimension's mean, exact."""
        return self.n * x - self.sums

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.distances(x) / self.n @ self.components / np.sqrt(self.variances)


def on_grid(embeddings: DataFrame) -> DataFrame:
    """``vec_id, x``: each vector's entries as whole steps of the grid.

    Vectors that are null or hold a null, infinite or not-a-number entry are left
    out, and so are those with an entry too large for the grid.
    """
    entries = F.transform("embedding", lambda entry: F.floor(entry.cast("double") * STEPS))
    fits = F.forall(F.transform("embedding", lambda entry: F.abs(entry.cast("double") * STEPS) < LARGEST), lambda ok: F.coalesce(ok, F.lit(False)))
    return embeddings.where(fits).select("vec_id", F.transform(entries, lambda entry: entry + OFFSET).alias("x"))


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch as the rows of a matrix."""
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def _added(vectors: DataFrame, terms: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``terms`` over all vectors; every task adds up its own first."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = terms(_rows(batch))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "value": total.ravel()})

    found = vectors.select("x").mapInArrow(partial, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([row["value"] for row in found.orderBy("place").collect()])


def same_length(vectors: DataFrame) -> DataFrame:
    """The vectors of the most frequent length, or of the greatest such length; others share no covariance with them."""
    sizes = vectors.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size"))
    common = sizes.first()
    return vectors.where(F.size("x") == (common["size"] if common else 0))


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit to all ``vectors`` (``x``, arrays of whole numbers of one length), each repeat included.

    Dimensions that never vary, and those that others determine, add no component.
    Without vectors there is none.
    """
    n = vectors.count()
    sums = _added(vectors, lambda x: x.sum(axis=0), "long")
    d = len(sums)
    if not d:
        return Whitening(n, sums.astype(np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)

    def products(x: np.ndarray) -> np.ndarray:
        centred = (n * x - sums) / n
        return centred.T @ centred

    covariance = _added(vectors, products, "double").reshape(d, d) / n
    covariance = (covariance + covariance.T) / 2
    variances, vectors_ = eigenvectors(covariance)
    kept = np.flatnonzero(variances > LEAST_SHARE * max(variances[0], 1e-300))[:components]
    return Whitening(n, sums, vectors_[:, kept], variances[kept], float(np.trace(covariance)))


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors in columns, to double precision.

    Equal eigenvalues get some orthonormal basis of their space.  Each vector's
    largest entry is positive.
    """
    scale = np.abs(a).max() or 1.0
    x = np.linalg.eigh((a / scale).astype(np.float32))[1]
    for kind in (np.float64, np.longdouble):
        exact, x = a.astype(kind) / scale, x.astype(kind)
        for _ in range(8):  # errors square each time, down to what rounding allows for the smallest gap
            x, step = _corrected(exact, x)
            if step < 8 * np.finfo(kind).eps * len(a):
                break
    x = x + x @ (np.eye(len(a)) - x.T @ x) / 2
    values = np.einsum("ij,ij->j", x, exact @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-values, kind="stable")
    x = x[:, order] / np.sqrt(np.einsum("ij,ij->j", x, x))[order]
    x = x * np.sign(x[np.abs(x).argmax(axis=0), np.arange(len(a))])
    return (values[order] * scale).astype(float), x.astype(float)


def _corrected(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, float]:
    """One Ogita-Aishima iteration: better eigenvectors than ``x``, and the size of the largest correction."""
    x, rest, inner, values, close = _clusters_solved(a, x)
    gaps = values - values[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        step = np.where(np.abs(gaps) > close, (inner + values * rest) / gaps, rest / 2)
    return x + x @ step, float(np.abs(step).max())


def _residuals(a: np.ndarray, x: np.ndarray):
    """How far ``x`` is from orthonormal, ``a`` in its basis, the eigenvalues, and the gap below which they can't be told apart."""
    rest = np.eye(len(a), dtype=a.dtype) - x.T @ x
    inner = x.T @ (a @ x)
    values = np.diag(inner) / (1 - np.diag(rest))
    off = np.sqrt(((inner - np.diag(values)) ** 2).sum())
    return rest, inner, values, 2 * (off + np.sqrt((a**2).sum() * (rest**2).sum()))


def _clusters_solved(a: np.ndarray, x: np.ndarray):
    """``x`` and its residuals, after eigenvectors of close eigenvalues were turned to their own solution.

    Within a cluster the matrix is taken less the mean eigenvalue, so that single
    differences keep their digits.
    """
    rest, inner, values, close = _residuals(a, x)
    order = np.argsort(values, kind="stable")
    clusters = np.split(order, np.flatnonzero(np.diff(values[order]) > close) + 1)
    if all(len(cluster) == 1 for cluster in clusters):
        return x, rest, inner, values, close
    x = x.copy()
    for cluster in clusters:
        if len(cluster) > 1:
            part, mean = np.ix_(cluster, cluster), values[cluster].mean()
            within = inner[part] - mean * (np.eye(len(cluster), dtype=a.dtype) - rest[part])
            within = (within + within.T) / 2
            x[:, cluster] = x[:, cluster] @ np.linalg.eigh((within / (np.abs(within).max() or 1)).astype(float))[1]
    return x, *_residuals(a, x)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest absolute entry of the whitened vectors' covariance minus the identity, measured over all vectors."""

    def products(x: np.ndarray) -> np.ndarray:
        whitened = model.apply(x)  # centred already
        return whitened.T @ whitened

    k = len(model.variances)
    return float(np.abs(_added(vectors, products, "double").reshape(k, k) / model.n - np.eye(k)).max()) if k else 0.0


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id, deviation, whitened``: each vector's whitened components, an array of doubles.

    ``deviation`` is the exact squared distance from the mean, times the squared
    number of fitted vectors; null where it exceeds a long.
    """

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _rows(batch)
            distances, whitened = model.distances(x), model.apply(x)
            fits = (distances.astype(float) ** 2).sum(axis=1) < 2.0**62
            deviation = pa.array((distances**2).sum(axis=1), mask=~fits)
            ends = np.arange(0, whitened.size + 1, max(whitened.shape[1], 1), dtype=np.int32) if whitened.size else np.zeros(len(x) + 1, np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), deviation, pa.ListArray.from_arrays(ends, whitened.ravel())], ["vec_id", "deviation", "whitened"]
            )

    return vectors.select(F.col("vec_id").cast("long"), "x").mapInArrow(projected, "vec_id long, deviation long, whitened array<double>")


def whitened_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per vector and component of ``embeddings``, with the share of variance that the component explains.

    Columns: ``vec_id, component, n, deviation, whitened, explained,
    identity_error``.
    """
    vectors = same_length(on_grid(load_table(spark, tables_dir, "embeddings")))
    model = fit(vectors)
    explained = F.array(*[F.lit(float(share)) for share in model.variances / (model.total or 1)]).cast("array<double>")
    rows = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(identity_error(vectors, model)).alias("identity_error"),
    )
