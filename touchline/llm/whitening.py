"""Whitening of embeddings by an eigendecomposition that grows row by row.

Every partition keeps the spectrum of the scatter matrix of its rows: a centred row is a rank-one
change of it, whose new eigenvalues are the roots of a secular equation.  Spectra of partitions
are combined by further rank-one changes.  A last pass over the rows measures their covariance
along the combined eigenvectors and turns these into the exact ones (Rayleigh-Ritz).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.vectors import usable_vector, whole_steps
from touchline.sources.tables import cut_lineage

#: Rows of a partition whose spectrum one task builds, on average.
PART_ROWS = 1024
#: Matrices or spectra that one task combines.
FAN_IN = 16
#: Steps of the root search at most; it usually ends after five.
STEPS = 60
EPS, CLOSE = np.finfo(float).eps, 1e-7
#: Components whose variance is below this share of the largest have none but rounding.
FLAT = 1e-12


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(weights / (poles - x))``, each as a pole's number and the distance from it.

    ``poles`` rise strictly and ``weights`` are positive, so that one root lies after every pole.
    The distance is from the nearer pole, which keeps close roots exact to the last digits.
    """
    n, line = len(poles), np.arange(len(poles))
    after = np.append(poles[1:], poles[-1] + weights.sum())
    width = after - poles
    middle = 1 + (weights / (poles - (poles + width / 2)[:, None])).sum(axis=1)
    near = np.where((middle < 0) & (line < n - 1), line + 1, line)
    gaps = poles - poles[near][:, None]
    left = middle >= 0
    start = np.where(near == line, 0.0, -width)
    low, high = np.where(left, start, start + width / 2), np.where(left, start + width / 2, start + width)
    x = (low + high) / 2
    below = (line <= line[:, None]).astype(float)
    for _ in range(STEPS):
        part = 1 / (gaps - x[:, None])
        value = 1 + part @ weights
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        part *= part
        both = part @ weights
        part *= below
        one = part @ weights
        # The poles on either side are kept and all others taken as constant: a quadratic equation.
        p = gaps[line, line] - x
        q = np.append(gaps[line[:-1], line[1:]], 0) - x
        q[-1] = 0
        c = value - p * one - q * (both - one)
        a, b = (p + q) * value - p * q * both, p * q * value
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        step[-1] = p[-1] + p[-1] ** 2 * one[-1] / c[-1]
        close = np.abs(step) <= CLOSE * np.abs(x)
        new = x + step
        x = np.where(close | ((new >= low) & (new <= high)), new, (low + high) / 2)
        # Each step doubles the digits, so the one just taken has brought the rest.
        if close.all():
            break
    return near, x


def rank_one_change(values: np.ndarray, vectors: np.ndarray, added: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising eigenvalues and eigenvectors of ``vectors diag(values) vectors' + added added'``."""
    z, values, vectors = added @ vectors, values.copy(), vectors.copy()
    small = 8 * EPS * max(np.abs(values).max(), z @ z, 1e-300)
    # Deflation: of equal eigenvalues one takes the whole change, and what is not changed stays.
    for i in np.flatnonzero(np.diff(values) <= small):
        if z[i]:
            length = np.hypot(z[i], z[i + 1])
            c, s = z[i + 1] / length, z[i] / length
            vectors[:, [i, i + 1]] = np.stack([c * vectors[:, i] - s * vectors[:, i + 1], s * vectors[:, i] + c * vectors[:, i + 1]], axis=1)
            z[i], z[i + 1] = 0, length
    on = np.flatnonzero(np.abs(z) * np.sqrt(z @ z) > small)
    if not len(on):
        return values, vectors
    poles, line = values[on], np.arange(len(on))
    near, offset = secular_roots(poles, z[on] ** 2)
    # Distance of every pole (line) from every root (column).
    apart = (poles[:, None] - poles[near]) - offset
    # The change for which the roots found are exact keeps the eigenvectors at right angles.
    others = poles[:, None] - np.where(line < line[:, None], poles, np.append(poles[1:], 0))
    others[:, -1] = -1
    exact = np.sqrt(np.abs(np.prod(apart / others, axis=1)))
    turned = np.copysign(exact, z[on])[:, None] / apart
    turned /= np.sqrt((turned**2).sum(axis=0))
    values[on], vectors[:, on] = poles[near] + offset, vectors[:, on] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum:
    """Eigenvalues and eigenvectors of the scatter of ``n`` rows about their mean."""

    def __init__(self, n: int, mean: np.ndarray, values: np.ndarray, vectors: np.ndarray):
        self.n, self.mean, self.values, self.vectors = n, mean, values, vectors

    def add(self, n: int, mean: np.ndarray) -> None:
        """Take in ``n`` rows that all equal ``mean``."""
        off = mean - self.mean
        self.values, self.vectors = rank_one_change(self.values, self.vectors, off * np.sqrt(self.n * n / (self.n + n)))
        self.n, self.mean = self.n + n, self.mean + off * (n / (self.n + n))

    def combine(self, other: Spectrum) -> None:
        """Take in the rows of another spectrum: its mean, then its scatter, one direction at a time."""
        self.add(other.n, other.mean)
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.values, self.vectors = rank_one_change(self.values, self.vectors, vector * np.sqrt(value))


def _as_frame(parts: list[np.ndarray], at: int) -> pd.DataFrame:
    return pd.DataFrame({"at": [at], "parts": [np.concatenate([np.ravel(p) for p in parts]).astype(float)]})


def _combined(partials: DataFrame, combine) -> np.ndarray | None:
    """One array out of one for each partition, combined in groups of ``FAN_IN`` at a time."""
    partials = cut_lineage(partials, "partials")
    while True:
        n = partials.agg(F.max("at")).first()[0]
        if n is None:
            return None

        def group(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("at")
            return _as_frame([combine(rows["parts"].to_list())], int(rows["at"].iloc[0]) // FAN_IN)

        partials = cut_lineage(partials.groupBy(F.floor(F.col("at") / FAN_IN)).applyInPandas(group, "at bigint, parts array<double>"), "partials")
        if n < FAN_IN:
            return np.array(partials.first()["parts"])


def _per_partition(rows: DataFrame, start, take, finish) -> DataFrame:
    """``finish(state)`` of every partition with rows, where ``take(state, matrix)`` takes a batch."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        state = None
        for batch in batches:
            if len(batch):
                matrix = np.stack(batch["x"].to_list())
                state = take(start(matrix) if state is None else state, matrix)
        if state is not None:
            yield _as_frame(finish(state), TaskContext.get().partitionId())
    return rows.mapInPandas(run, "at bigint, parts array<double>")


def _pack(spectrum: Spectrum) -> list:
    return [[spectrum.n], spectrum.mean, spectrum.values, spectrum.vectors]


def _unpack(parts: np.ndarray, dim: int) -> Spectrum:
    return Spectrum(int(parts[0]), parts[1 : dim + 1], parts[dim + 1 : 2 * dim + 1], parts[2 * dim + 1 :].reshape(dim, dim))


def _combine_spectra(dim: int):
    def combine(parts: list[np.ndarray]) -> np.ndarray:
        whole = _unpack(parts[0], dim)
        with np.errstate(all="ignore"):
            for other in parts[1:]:
                whole.combine(_unpack(other, dim))
        return np.concatenate([np.ravel(p) for p in _pack(whole)])
    return combine


def spectrum_of_rows(rows: DataFrame, dim: int) -> Spectrum:
    """The spectrum of all rows ``x``, each taken in as one rank-one change."""
    def take(state: Spectrum, matrix: np.ndarray) -> Spectrum:
        with np.errstate(all="ignore"):  # a step that divides by zero is replaced by halving
            for row in matrix.astype(float):
                state.add(1, row)
        return state

    start = lambda matrix: Spectrum(0, matrix[0].astype(float), np.zeros(dim), np.eye(dim))
    return _unpack(_combined(_per_partition(rows, start, take, _pack), _combine_spectra(dim)), dim)


def _covariance_along(rows: DataFrame, n: int, sums: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Covariance of the exactly centred rows along ``axes``, a column each."""
    def take(state: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        along = ((n * matrix - sums) / n) @ axes
        return state + along.T @ along

    start = lambda matrix: np.zeros((axes.shape[1],) * 2)
    total = _combined(_per_partition(rows, start, take, lambda state: [state]), lambda parts: np.sum(parts, axis=0))
    return total.reshape(axes.shape[1], -1) / n


class Whitening:
    """What whitens a row: its centre ``sums / n``, and the components, a column each, with their variance."""

    def __init__(self, n: int, sums: np.ndarray, components: np.ndarray, variances: np.ndarray, explained: np.ndarray, identity_error: float):
        self.n, self.sums, self.components, self.variances = n, sums, components, variances
        self.explained, self.identity_error = explained, identity_error

    def apply(self, x: str = "x") -> Column:
        """``deviation`` and ``whitened`` of rows of whole numbers."""
        n, sums, scaled = self.n, self.sums, self.components / np.sqrt(self.variances)

        @F.pandas_udf("deviation bigint, whitened array<double>")
        def whiten(rows: pd.Series) -> pd.DataFrame:
            if not len(rows):
                return pd.DataFrame({"deviation": [], "whitened": []})
            off = n * np.stack(rows.to_list()) - sums
            return pd.DataFrame({"deviation": (off**2).sum(axis=1), "whitened": list((off / n) @ scaled)})
        return whiten(x)


def learn_whitening(distinct: DataFrame, n_components: int = 16) -> Whitening | None:
    """Whitening learned from ``distinct (x array<bigint>)``, a stored table; None if it is empty."""
    first = distinct.first()
    if first is None:
        return None
    dim, n = len(first["x"]), distinct.count()
    by_place = distinct.select(F.posexplode("x").alias("place", "entry")).groupBy("place").agg(F.sum("entry").alias("sum"))
    sums = np.array([r["sum"] for r in by_place.orderBy("place").collect()], np.int64)
    basis = np.linalg.qr(spectrum_of_rows(distinct.repartition(-(-n // PART_ROWS), "x"), dim).vectors)[0]
    variances, turn = np.linalg.eigh(_covariance_along(distinct, n, sums, basis))
    kept = [i for i in np.argsort(-variances)[:n_components] if variances[i] > FLAT * variances.max()]
    components, own = basis @ turn[:, kept], variances[kept]
    if not len(own):
        return Whitening(n, sums, components, own, own, 0.0)
    whitened = _covariance_along(distinct, n, sums, components / np.sqrt(own))
    return Whitening(n, sums, components, own, own / variances.sum(), float(np.abs(whitened - np.eye(len(own))).max()))


def whiten(vectors: DataFrame, n_components: int = 16, scale: int = 64, offset: int = 1_000_000, vector: str = "embedding") -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for every usable row.

    Entries count as whole numbers of ``1 / scale``, rounded down, plus ``offset``.  Means and
    covariance are over the distinct vectors, of which there are ``n``.  ``deviation`` is the exact
    squared distance from the mean, times ``n`` squared, and must fit 64 bits.  Components are
    numbered from 1 by falling variance; those without variance are left out, so equal vectors
    alone give no rows, and neither does an empty table.  Null vectors and those with null or
    non-finite entries are left out, repeated rows stay.  All vectors have one length.
    """
    rows = vectors.where(usable_vector(vector)).select("vec_id", F.transform(whole_steps(vector, scale), lambda c: c + offset).alias("x"))
    model = learn_whitening(cut_lineage(rows.select("x").distinct(), "distinct-vectors"), n_components)
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    found = rows.select("vec_id", model.apply().alias("found")).select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("at", "whitened"))
    explained = F.array(*[F.lit(float(e)) for e in model.explained])
    return found.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
                        F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
