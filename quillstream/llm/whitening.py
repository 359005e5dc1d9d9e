"""Whitening of embeddings along their leading principal components.

Entries are taken in whole steps of ``1 / scale``, so that the sums over all vectors are exact and
do not depend on how Spark deals the rows. The leading eigenvalues of the covariance are found one
by one: LDLᵀ factorisations of the shifted matrix count the eigenvalues above a value and so slice
the spectrum until one is alone, Rayleigh quotient iteration then finds it, and two more counts
certify its number.
"""

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstream.config import saved

#: Steps beyond this are taken for damage, as infinite entries are. It keeps all sums exact.
LARGEST = 2**31


class Whitening(NamedTuple):
    """``directions`` holds a unit eigenvector in each row, ``variances`` their eigenvalues."""
    scale: int
    n: int
    sums: tuple[int, ...]
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def count_above(matrix: np.ndarray, value: float) -> int:
    """How many eigenvalues of a symmetric ``matrix`` exceed ``value``: as many as the factor D of
    the LDLᵀ factorisation of ``matrix - value`` has positive ones. Pivots are the largest left."""
    a, positive = matrix - value * np.eye(len(matrix)), 0
    while len(a):
        diagonal = np.abs(np.diag(a))
        off = np.abs(a)
        np.fill_diagonal(off, 0)
        r, (p, q) = int(diagonal.argmax()), divmod(int(off.argmax()), len(a))
        if diagonal[r] == 0 and off[p, q] == 0:
            break
        if diagonal[r] >= 0.64 * off[p, q]:
            chosen = [r]
            positive += bool(a[r, r] > 0)
        else:
            chosen = [p, q]
            positive += 1  # such a pair has one eigenvalue on either side
        rest = np.delete(np.arange(len(a)), chosen)
        columns = a[np.ix_(rest, chosen)]
        a = a[np.ix_(rest, rest)] - columns @ np.linalg.solve(a[np.ix_(chosen, chosen)], columns.T)
    return positive


def _refined(matrix: np.ndarray, x: np.ndarray, guess: float, found: list[np.ndarray], close: float):
    """Eigenvalue and vector near ``guess``, by Rayleigh quotients after steps with a fixed shift."""
    def solved(shift: float, x: np.ndarray) -> np.ndarray:
        try:
            x = np.linalg.solve(matrix - shift * np.eye(len(matrix)), x)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            x = np.linalg.solve(matrix - (shift + close) * np.eye(len(matrix)), x)
        for other in found:
            x = x - (other @ x) * other
        return x / np.linalg.norm(x)

    for _ in range(3):
        x = solved(guess, x)
    for _ in range(30):
        value = float(x @ matrix @ x)
        if np.linalg.norm(matrix @ x - value * x) <= close:
            break
        x = solved(value, x)
    x = solved(value, x)  # one step past the limit gives the vector full precision
    return float(x @ matrix @ x), x


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance ``matrix``, falling, and their unit vectors
    as rows, each with its largest entry positive. Directions without variance are left out.
    Equal eigenvalues get any vectors that are orthogonal."""
    size = float(np.abs(matrix).sum(1).max(initial=0.0))
    close = 4 * len(matrix) * np.finfo(float).eps * size
    values, vectors = [], []
    start = np.random.default_rng(0)
    usable = min(count, count_above(matrix, close)) if size else 0
    top = 2 * size
    while len(values) < usable:
        k, low, high = len(values), close, top
        inside = count_above(matrix, low) - k
        while True:
            middle = (low + high) / 2
            if inside == 1 or high - low <= 2 * close:
                value, x = _refined(matrix, start.standard_normal(len(matrix)), middle, vectors, close)
                certain = count_above(matrix, value - 2 * close) > k >= count_above(matrix, value + 2 * close)
                if certain or high - low <= 2 * close:
                    break
            above = count_above(matrix, middle) - k
            if above > 0:
                low, inside = middle, above
            else:
                high = middle
        values.append(value)
        vectors.append(x if x[np.abs(x).argmax()] > 0 else -x)
        top = min(top, value + 2 * close)
    order = np.argsort(-np.array(values), kind="stable")
    return np.array(values)[order], np.array(vectors).reshape(-1, len(matrix))[order]


def _steps(embeddings: DataFrame, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``x``, the vector in whole steps, of the rows whose vector is sound."""
    steps = F.transform(F.col(vector_col).cast("array<double>"), lambda c: F.when(
        F.abs(c * scale) < LARGEST, F.floor(c * scale)))
    rows = embeddings.select(F.col(id_col).cast("long").alias("vec_id"), steps.alias("x"))
    return rows.filter("size(x) > 0 and forall(x, c -> c is not null)")


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.int64).reshape(len(column), -1)


def _added_up(rows: DataFrame, parts: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """The sum over all vectors ``x`` of the numbers that ``parts`` gives for some of them. Every
    task adds up its own, so only one number of each place reaches the driver."""
    arrow = pa.decimal128(38, 0) if kind.startswith("decimal") else pa.float64()

    def run(batches: Iterator[pa.RecordBatch]):
        total = None
        for batch in batches:
            if batch.num_rows:
                part = parts(_matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            values = [Decimal(int(v)) for v in total] if kind.startswith("decimal") else total.tolist()
            yield pa.RecordBatch.from_arrays([pa.array(range(len(values)), pa.int32()), pa.array(values, arrow)], ["at", "v"])

    sums = rows.select("x").mapInArrow(run, f"at int, v {kind}").groupBy("at").agg(F.sum("v").cast(kind).alias("v"))
    return [row["v"] for row in sorted(sums.collect())]


def _exact(x: np.ndarray) -> np.ndarray:
    """``x`` as 64-bit numbers where its products cannot overflow, else as Python's."""
    return x if len(x) * float(np.abs(x).max(initial=0)) ** 2 < 2**62 else x.astype(object)


def fit_whitening(embeddings: DataFrame, components: int, scale: int = 256, id_col: str = "vec_id",
                  vector_col: str = "embedding") -> Whitening | None:
    """Learn the leading ``components`` from every distinct vector of ``embeddings``, each once.

    Vectors that are null, empty or hold a null, not finite or huge entry teach nothing, and
    neither do those of another length than most (of equally frequent lengths the longest counts).
    Returns None without any vector. Fewer components are found where the vectors vary in fewer
    directions. Only sums over pairs of dimensions reach the driver.
    """
    sound = _steps(embeddings, scale, id_col, vector_col)
    length = sound.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if length is None:
        return None
    d = length["d"]
    rows = saved(sound.filter(F.size("x") == d).groupBy("x").agg(F.lit(1).alias("one")).select("x"), "distinct-vectors")
    n, *sums = map(int, _added_up(rows, lambda x: np.append(len(x), x.sum(0)), "decimal(38,0)"))
    middle = np.array([s // n for s in sums], np.int64)
    upper = np.triu_indices(d)

    def products(x: np.ndarray) -> np.ndarray:
        x = _exact(x - middle)
        # Products are taken in floating point where all their sums stay whole numbers of 53 bits.
        small = x.dtype == np.int64 and len(x) * float(np.abs(x).max(initial=0)) ** 2 < 2**53
        squares = (x.astype(float).T @ x.astype(float)).astype(np.int64) if small else x.T @ x
        return np.concatenate([x.sum(0), squares[upper]]).astype(object)

    found = [int(v) for v in _added_up(rows, products, "decimal(38,0)")]
    first, second = found[:d], found[d:]
    covariance = np.zeros((d, d))
    for i, j, s in zip(*upper, second):
        covariance[i, j] = covariance[j, i] = (n * s - first[i] * first[j]) / (n * n)
    variances, directions = leading_eigenpairs(covariance, components)
    model = Whitening(scale, n, tuple(sums), directions, variances, float(np.trace(covariance)), 0.0)
    k = len(variances)
    if not k:
        return model

    def moments(x: np.ndarray) -> np.ndarray:
        y = _whitened(x, model)
        return np.concatenate([y.sum(0), (y.T @ y).reshape(-1)])

    checked = np.array(_added_up(rows, moments, "double")) / n
    error = checked[k:].reshape(k, k) - np.outer(checked[:k], checked[:k]) - np.eye(k)
    return model._replace(identity_error=float(np.abs(error).max()))


def _centred(x: np.ndarray, model: Whitening) -> np.ndarray:
    """``n * x - sums``, exact; the sums are of whole numbers, so this is n times the distance."""
    exact = np.int64 if model.n * LARGEST < 2**62 else object
    return x.astype(exact) * model.n - np.array(model.sums, exact)


def _whitened(x: np.ndarray, model: Whitening) -> np.ndarray:
    return _centred(x, model).astype(float) / model.n @ model.directions.T / np.sqrt(model.variances)


def whiten(embeddings: DataFrame, model: Whitening | None, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Every sound vector's value on each component, uncorrelated and of variance 1.

    Returns a row for each vector and component: ``vec_id``, ``component`` (from 1), ``whitened``
    and ``deviation``, the sum over dimensions of the squares of n times the distance from the
    mean, in steps (null where that exceeds 64 bits). Rows that ``fit_whitening`` would skip give
    none, and a model of None or without components gives no rows at all. Ids may be null or
    repeated; other columns are ignored.
    """
    kind = "vec_id long, component int, whitened double, deviation long"
    k = len(model.variances) if model else 0
    sound = _steps(embeddings, model.scale if model else 1, id_col, vector_col)

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1))
            far = _centred(x, model)
            # Whole numbers of 64 bits wrap around, which leaves any sum that fits them right.
            fits = (far.astype(float) ** 2).sum(1) < 2**63 * (1 - 1e-9)
            squares = [int(s) if ok else None for s, ok in zip((far * far).sum(1).tolist(), fits)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), k))),
                 pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(_whitened(x, model).reshape(-1)),
                 pa.array([s for s in squares for _ in range(k)], pa.int64())],
                ["vec_id", "component", "whitened", "deviation"])

    if not k:
        return sound.sparkSession.createDataFrame([], kind)
    return sound.filter(F.size("x") == len(model.sums)).mapInArrow(run, kind)
