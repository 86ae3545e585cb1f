"""Principal components of a vector table, and the vectors whitened by them.

The leading eigenvectors of the covariance come from subspace iteration with a
Chebyshev filter.  A small block of directions Q is multiplied by the covariance
in one pass over the rows, as the sum of Xc'(Xc Q) over centred rows Xc; a
polynomial of such products damps the part of the spectrum that is not wanted.
QR and a Rayleigh-Ritz step then turn the block into eigenvectors, until their
residuals are down to rounding.  Only blocks of dimensions x directions meet the driver.

Vectors are read as whole numbers, so sums and centring are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 1024.0
OFFSET = 100_000
#: Directions followed beside the wanted ones, so that the wanted spectrum is well apart from the rest.
SPARE = 24
#: Degree of the filter polynomial: passes over the rows between two Rayleigh-Ritz steps.
DEGREE = 8
#: Residual, against the largest eigenvalue, at which a block is settled.
SETTLED = 1e-13
_LARGEST = float(1 << 40)

WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double"


def whole_numbers(column: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors in ``column``, and floor(1024 c) + 100000 of their entries."""
    lists = column.cast(pa.large_list(pa.float64()))
    ends, flat = lists.offsets.to_numpy(), lists.values
    sizes = np.diff(ends) * np.asarray(lists.is_valid())
    rows = np.flatnonzero(sizes == dims)
    values = flat.to_numpy(zero_copy_only=False)
    entries = np.floor(values[ends[rows][:, None] + np.arange(dims)] * STEPS)
    good = (np.abs(entries) < _LARGEST).all(1)
    return rows[good], entries[good].astype(np.int64) + OFFSET


@dataclass
class Fit:
    """Number of vectors and their exact sums per dimension; the components with their share of the variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    total: float

    def scaled(self, x: np.ndarray) -> np.ndarray:
        """n times each vector's deviation from the mean, exactly."""
        return self.n * x - self.sums

    def centred(self, x: np.ndarray) -> np.ndarray:
        return self.scaled(x) / self.n

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.eigenvalues)


def _summed(vectors: DataFrame, dims: int, columns: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of ``part`` (whole-number vectors to a table of ``columns`` columns), added up per task and then by Spark."""
    kind = "long" if columns == 0 else "double"
    width = max(1, columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            _, x = whole_numbers(batch.column(0), dims)
            if len(x):
                table = part(x)
                total = table if total is None else total + table
        if total is not None:
            cells = {f"c{i}": total[:, i] for i in range(width)}
            yield pa.RecordBatch.from_pydict({"line": np.arange(len(total), dtype=np.int32), **cells})

    names = [f"c{i}" for i in range(width)]
    parts = vectors.mapInArrow(run, "line int, " + ", ".join(f"{c} {kind}" for c in names))
    rows = sorted(parts.groupBy("line").agg(*[F.sum(c).alias(c) for c in names]).collect())
    return np.array([[row[c] for c in names] for row in rows], np.int64 if columns == 0 else float).reshape(-1, width)


def fit(vectors: DataFrame, dims: int, wanted: int) -> Fit | None:
    """The leading ``wanted`` components of one column of vectors; fewer where the rows span fewer directions, None without rows."""
    sums = _summed(vectors, dims, 0, lambda x: np.append(x.sum(0), len(x))[:, None])[:, 0]
    if not len(sums):
        return None
    found = Fit(int(sums[-1]), sums[:-1], np.zeros((dims, 0)), np.zeros(0), 0.0)
    spread = lambda x: (found.centred(x) ** 2).sum(0)[:, None]
    found.total = float(_summed(vectors, dims, 1, spread).sum()) / found.n
    if not found.total:
        return found

    def times(q: np.ndarray) -> np.ndarray:
        """The covariance times ``q``: one pass over all rows."""

        def part(x: np.ndarray) -> np.ndarray:
            c = found.centred(x)
            return c.T @ (c @ q)

        return _summed(vectors, dims, q.shape[1], part) / found.n

    block = min(dims, wanted + SPARE)
    q = np.linalg.qr(np.random.default_rng(0).standard_normal((dims, block)))[0]
    best, worse = np.inf, 0
    while True:
        product = times(q)
        small = q.T @ product
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, product = q @ turn, product @ turn
        residual = np.linalg.norm(product - q * values, axis=0)[:wanted].max() / values[0]
        # Rounding ends the descent: settled, or no better for two rounds.
        worse = worse + 1 if residual > best / 2 else 0
        best = min(best, residual)
        if residual <= SETTLED or (worse >= 2 and residual < 1e-10):
            break
        q = _filtered(times, q, product, max(values[-1], 1e-12 * values[0]), values[0])
    real = int((values[:wanted] > 1e-11 * values[0]).sum())
    found.components, found.eigenvalues = q[:, :real], values[:real]
    largest = np.abs(found.components).argmax(0)
    found.components = found.components * np.sign(found.components[largest, np.arange(real)])
    return found


def _filtered(times: Callable, q: np.ndarray, product: np.ndarray, unwanted: float, top: float) -> np.ndarray:
    """``q`` after a Chebyshev polynomial that stays small on [0, ``unwanted``] and grows fast above, scaled to 1 at ``top``."""
    half = unwanted / 2
    first = sigma = half / (top - half)
    before, now = q, (product - half * q) * (sigma / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - sigma)
        before, now = now, (times(now) - half * now) * (2 * following / half) - sigma * following * before
        sigma = following
    return np.linalg.qr(now / np.linalg.norm(now, axis=0))[0]


def _deviations(scaled: np.ndarray) -> pa.Array:
    """Exact sums of squares; null where one does not fit into 64 bits."""
    if not len(scaled) or float(np.abs(scaled).max()) ** 2 * scaled.shape[1] < 2.0**62:
        return pa.array((scaled**2).sum(1), pa.int64())
    exact = (scaled.astype(object) ** 2).sum(1)
    return pa.array([int(v) if v < 1 << 63 else None for v in exact], pa.int64())


def whiten(vectors: DataFrame, column: str = "embedding", components: int = 8) -> DataFrame:
    """Every usable vector of ``vectors`` (``vec_id`` and ``column``) along its leading components, each scaled to unit variance.

    Entries c count as floor(1024 c) + 100000.  Returns a row per vector and component: ``vec_id``, ``component`` (from 1,
    by falling variance), ``n`` vectors in all, ``deviation`` (squared distance from the mean, times n squared; null
    beyond 64 bits), ``whitened``, ``explained`` (the component's share of the variance) and ``identity_error`` (largest entry
    of the whitened vectors' covariance minus the identity).

    Null and empty vectors take no part, nor those with a null, non-finite or huge entry (1024 c of 2**40 or more) or with
    another length than most have.  Repeated rows count each time.  There are fewer components if the vectors span fewer
    directions, and no rows if all are equal or none is usable.  Other columns are ignored.
    """
    entries = vectors.select(column)
    sizes = entries.groupBy(F.size(column).alias("dims")).count().where("dims > 0")
    usual = sizes.orderBy(F.desc("count"), "dims").first()
    found = usual and fit(entries, usual["dims"], components)
    if not found or not len(found.eigenvalues):
        return vectors.sparkSession.createDataFrame([], WHITENED + ", identity_error double")
    dims, real = usual["dims"], len(found.eigenvalues)

    def moments(x: np.ndarray) -> np.ndarray:
        w = found.whiten(x)
        return np.vstack([w.T @ w, w.sum(0)])

    sums = _summed(entries, dims, real, moments) / found.n
    error = float(np.abs(sums[:-1] - np.outer(sums[-1], sums[-1]) - np.eye(real)).max())
    shares = found.eigenvalues / found.total

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = whole_numbers(batch.column(1), dims)
            each = np.repeat(np.arange(len(rows)), real)
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": batch.column(0).take(pa.array(rows)).take(pa.array(each)),
                    "component": np.tile(np.arange(1, real + 1, dtype=np.int32), len(rows)),
                    "n": np.full(len(each), found.n),
                    "deviation": _deviations(found.scaled(x)).take(pa.array(each)),
                    "whitened": found.whiten(x).ravel(),
                    "explained": np.tile(shares, len(rows)),
                }
            )

    ids = vectors.select(F.col("vec_id").cast("long"), column)
    return ids.mapInArrow(run, WHITENED).withColumn("identity_error", F.lit(error))
