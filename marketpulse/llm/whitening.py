"""Whitening of vectors by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows Y are never gathered, and neither is their covariance.  Each step sends a block of directions V
to the tasks, which return sums over their rows: the products YᵀYV and the inner products of the new left vectors
YV with one another and with all earlier ones.  From these the left vectors are made orthonormal, in full, and the
next directions follow from Yᵀ times them, made orthogonal to all earlier directions.  The left vectors
stay in the tasks: each is Y times a short vector, which is all that a step sends.

So Y V = U T with a small T, bidiagonal in blocks.  Its singular values and vectors give those of Y, and with them
the principal components of the rows and their deviations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.common import stored

#: Variance below this part of the largest is rounding: inner products of 16 digits tell deviations apart to about 8.
ROUNDING = 1e-12


@dataclass(frozen=True)
class Whitening:
    """The ``components`` (rows, unit length) of ``n`` integer vectors with sums ``total``, and their ``variances``, largest first."""

    n: int
    total: np.ndarray
    components: np.ndarray
    variances: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """``n * x - total``, whole numbers, so that nothing is lost beside large means."""
        return self.n * vectors - self.total

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's centred components over their deviations; NaN where the deviation is 0."""
        with np.errstate(divide="ignore", invalid="ignore"):
            scaled = self.components.T / np.sqrt(self.variances)
        scaled[:, self.variances <= 0] = np.nan
        return self.centred(vectors) / self.n @ scaled


def _summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], dtype: str = "double") -> np.ndarray:
    """The sum of ``part(vectors)``, an array of one fixed size, over all blocks of ``rows`` (``vector``).

    Tasks add up their own blocks, and Spark adds up the tasks, so the driver gets one array whatever their number.
    """
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for b in batches:
            own = part(np.stack(b["vector"].to_numpy()))
            total = own if total is None else total + own
        if total is not None:
            yield pd.DataFrame({"at": np.arange(len(total)), "value": total})

    sums = rows.select("vector").mapInPandas(partial, f"at int, value {dtype}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sums.orderBy("at").collect()])


def _orthogonal(new: np.ndarray, old: np.ndarray, scale: float) -> np.ndarray:
    """Orthonormal columns for what ``new`` adds to the orthonormal columns ``old``; parts below ``scale`` are rounding."""
    for _ in range(2):
        new = new - old @ (old.T @ new)
    u, s, _ = np.linalg.svd(new, full_matrices=False)
    u = u[:, s > scale]
    return np.linalg.qr(u - old @ (old.T @ u))[0] if u.shape[1] else u


def fit(rows: DataFrame, components: int, block: int = 8, seed: int = 0) -> Whitening | None:
    """The whitening of all ``rows`` (``vector``: whole numbers, equally many in each); None without rows.

    Steps go on until the directions span the whole space or the wanted components are exact to rounding.
    """
    sums = _summed(rows, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if not len(sums):
        return None
    total, n = sums[:-1], int(sums[-1])
    d = len(total)
    wanted, start = min(components, d), np.random.default_rng(seed)
    v = _orthogonal(start.standard_normal((d, min(block, d))), np.zeros((d, 0)), 0.0)
    spanned, left, back, t = np.zeros((d, 0)), np.zeros((d, 0)), np.zeros((d, 0)), np.zeros((0, 0))
    while True:
        # what the new left vectors have in common with the earlier ones, as far as known before this step
        known = back.T @ v
        ahead = v - left @ known
        width, past = ahead.shape[1], left.shape[1]

        def products(x: np.ndarray, ahead: np.ndarray = ahead, left: np.ndarray = left) -> np.ndarray:
            y = (n * x - total) / n
            new = y @ ahead
            return np.concatenate([(y.T @ new).ravel(), ((y @ left).T @ new).ravel(), (new.T @ new).ravel()])

        yty, rest, gram = np.split(_summed(rows, products), [d * width, (d + past) * width])
        yty, rest, gram = yty.reshape(d, width), rest.reshape(past, width), gram.reshape(width, width)
        squares, turn = np.linalg.eigh(gram - rest.T @ rest)
        largest = max(np.linalg.norm(t, 2) if t.size else 0.0, np.sqrt(max(np.trace(gram), 0.0)))
        kept = squares > ROUNDING * largest ** 2
        root, turn = np.sqrt(squares[kept]), turn[:, kept]
        spanned = np.hstack([spanned, v])
        t = np.block([[t, known + rest], [np.zeros((len(root), t.shape[1])), root[:, None] * turn.T]])
        new_back = (yty - back @ rest) @ turn / root
        left, back = np.hstack([left, (ahead - left @ rest) @ turn / root]), np.hstack([back, new_back])

        _, s, right = np.linalg.svd(t)
        s = np.append(s, np.zeros(len(right) - len(s)))
        beyond = new_back - spanned @ (spanned.T @ new_back)
        if spanned.shape[1] >= d or (spanned.shape[1] >= wanted + block and _settled(t, beyond, wanted)):
            return Whitening(n, total, right[:wanted] @ spanned.T, s[:wanted] ** 2 / n)
        v = _orthogonal(new_back, spanned, 1e-10 * largest)
        missing = min(block, d - spanned.shape[1]) - v.shape[1]
        if missing > 0:  # the directions so far lead nowhere else, so others are tried
            more = start.standard_normal((d, missing))
            v = np.hstack([v, _orthogonal(more, np.hstack([spanned, v]), 0.0)])
        v = v[:, :d - spanned.shape[1]]


def _settled(t: np.ndarray, beyond: np.ndarray, wanted: int) -> bool:
    """Whether the ``wanted`` largest singular vectors of ``t`` hold for all rows, ``beyond`` being what Yᵀ adds to the last block."""
    if not beyond.shape[1]:
        return False
    u, s, _ = np.linalg.svd(t)
    return bool(np.linalg.norm(beyond @ u[-beyond.shape[1]:, :wanted], axis=0).max() <= 1e-14 * s[0])


def whole_numbers(vectors: DataFrame, column: str, scale: float, shift: int) -> DataFrame:
    """``vectors`` with ``vector``: ``floor(scale * c) + shift`` of each entry c of ``column``.

    Rows whose vector is null or empty, or holds a null, NaN or infinite entry, are left out.
    """
    c = F.col(column)
    finite = F.forall(c, lambda e: F.coalesce(F.abs(e) < float("inf"), F.lit(False)) & ~F.isnan(e))
    scaled = F.transform(c, lambda e: (F.floor(F.lit(float(scale)) * e.cast("double")) + F.lit(shift)).cast("long"))
    return vectors.where((F.size(c) > 0) & finite).withColumn("vector", scaled)


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for every row of ``vectors`` and component.

    ``vectors`` has ``vec_id`` and ``vector``, whole numbers, equally many in each row.  Components are numbered from 1 by
    falling variance.  ``deviation`` is the sum of ``(n * x - total)^2`` over the dimensions; one beyond the range of a
    long is an error.  ``explained`` is the component's share of all variance, ``identity_error`` how far the covariance of
    the whitened rows is from the identity at most.  A component without variance (under ``ROUNDING``) has null for ``whitened`` and leaves the
    last figure alone; ``explained`` is null if nothing varies.  Repeated rows each count.
    """
    rows = stored(vectors.select(F.col("vec_id").cast("long"), "vector"), "whole-vectors")
    model = fit(rows, components)
    result = "vec_id long, n long, deviation long, whitened array<double>"
    if model is None:
        return rows.sparkSession.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                                     "explained double, identity_error double")
    varied = int((model.variances > ROUNDING * model.variances[0]).sum())
    model = Whitening(model.n, model.total, model.components, np.where(np.arange(len(model.variances)) < varied, model.variances, 0.0))

    def squares(x: np.ndarray) -> np.ndarray:
        w = model.whitened(x)[:, :varied]
        return np.concatenate([(w.T @ w).ravel(), w.sum(axis=0), [((model.centred(x) / model.n) ** 2).sum()]])

    sums = _summed(rows, squares)
    mean = sums[varied ** 2:-1] / model.n
    error = np.abs(sums[:varied ** 2].reshape(varied, varied) / model.n - np.outer(mean, mean) - np.eye(varied)).max(initial=0.0)
    trace = sums[-1] / model.n
    explained = [float(e / trace) if trace > 0 else None for e in model.variances]

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            x = np.stack(b["vector"].to_numpy())
            far = model.centred(x)
            if np.square(far, dtype=float).sum(axis=1).max() >= 2.0 ** 63:
                raise OverflowError("a deviation is beyond the range of a long")
            yield pd.DataFrame({"vec_id": b["vec_id"], "n": model.n, "deviation": (far ** 2).sum(axis=1), "whitened": list(model.whitened(x))})

    each = rows.mapInPandas(apply, result).select("vec_id", "n", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return each.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.nanvl("whitened", F.lit(None).cast("double")).alias("whitened"),
                       F.get(F.array(*map(F.lit, explained)).cast("array<double>"), F.col("at")).alias("explained"),
                       F.lit(float(error)).alias("identity_error"))
