"""Matrix-free PCA whitening of embeddings.

The covariance matrix is never formed; only its products with a few direction vectors are computed.
Each product takes one pass: every task centres its rows X and computes X.T @ (X @ directions), and
Spark sums the partial results. Tasks and the Spark driver hold only a few vectors per component,
regardless of the number of rows or dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from channelkpi.llm.batches import to_binary_array, flatten_to_bytes
from channelkpi.llm.jacobi_davidson import (
    Eigenpairs,
    SolverConfig,
    find_leading_eigenpairs,
)
from channelkpi.llm.vectors import IS_FINITE_SQL, to_list_array, to_padded_matrix
from channelkpi.session import write_parquet

DEFAULT_SEARCH = SolverConfig()

# A variance below this fraction of the largest variance is numerically zero.
_ZERO_VARIANCE_TOLERANCE = 1e-13

# Packed vector columns and their dtypes. Each batch uses the first one that stores it losslessly.
_CELL_DTYPES = {"singles": np.dtype("<f4"), "doubles": np.dtype("<f8")}

# Sized so that a batch stays in the CPU cache while it is centred and multiplied.
_CELLS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class CompensatedMean:
    """A mean stored as an estimate plus a correction, to keep precision far from the origin."""

    rough: np.ndarray
    rest: np.ndarray

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Subtract the mean from each row."""
        centred = rows - self.rough
        centred -= self.rest
        return centred


class Covariance:
    """The population covariance of a vector column (normalised by the row count).

    The vectors are packed and written to shared storage once, then read back for each product.
    """

    def __init__(self, vectors: DataFrame) -> None:
        valid_vectors = vectors.select(F.col("vector").cast("array<double>")).where(
            IS_FINITE_SQL
        )
        shape = valid_vectors.selectExpr(
            "count(*)", "nvl(max(size(vector)), 0)"
        ).first()
        self.count, self.dimension = shape
        self._rows = write_parquet(_pack_vectors(valid_vectors, self.dimension))
        approx_mean = self._average(
            lambda rows: rows.sum(axis=0, dtype=float), (self.dimension,)
        )
        correction, second_moment = self._average(
            lambda rows: np.stack(
                [((rows - approx_mean) ** power).sum(axis=0) for power in (1, 2)]
            ),
            (2, self.dimension),
        )
        self.mean = CompensatedMean(approx_mean, correction)
        self.trace = float((second_moment - correction**2).sum())

    def times(self, directions: np.ndarray) -> np.ndarray:
        """Multiply the covariance matrix by each column of ``directions`` in a single pass."""
        mean = self.mean

        def compute_partial_product(rows: np.ndarray) -> np.ndarray:
            centred = mean.centred(rows)
            return centred.T @ (centred @ directions)

        return self._average(compute_partial_product, directions.shape)

    def _average(
        self, batch_fn: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        """Sum ``batch_fn`` over all row batches and divide by the row count."""
        dimension = self.dimension
        n_elements = int(np.prod(shape))
        if not n_elements:
            return np.zeros(shape)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for rows in _unpack_vectors(batches, dimension):
                total += batch_fn(rows)
            yield pa.record_batch(
                {"place": np.arange(n_elements), "share": total.ravel()}
            )

        partial_sums = self._rows.mapInArrow(
            sum_partition, "place bigint, share double"
        )
        sums = (
            partial_sums.groupBy("place").agg(F.sum("share").alias("total")).toArrow()
        )
        return sums.sort_by("place")["total"].to_numpy().reshape(shape) / self.count


def _pack_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    """Serialize each vector to raw bytes so that a batch can be viewed directly as a matrix."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = to_padded_matrix(batch["vector"], dimension).ravel()
            with np.errstate(over="ignore"):
                name = (
                    "singles"
                    if (values == values.astype(_CELL_DTYPES["singles"])).all()
                    else "doubles"
                )
            columns = dict.fromkeys(_CELL_DTYPES, pa.repeat(b"", len(batch)))
            offsets = np.arange(len(batch) + 1) * dimension
            columns[name] = to_binary_array(values.astype(_CELL_DTYPES[name]), offsets)
            yield pa.record_batch(columns)

    return vectors.mapInArrow(
        pack, ", ".join(f"{name} binary" for name in _CELL_DTYPES)
    )


def _unpack_vectors(
    batches: Iterator[pa.RecordBatch], dimension: int
) -> Iterator[np.ndarray]:
    batch_size = max(_CELLS_PER_BATCH // dimension, 64)
    for batch in batches:
        for name, dtype in _CELL_DTYPES.items():
            rows = flatten_to_bytes(batch[name])[0].view(dtype).reshape(-1, dimension)
            yield from (
                rows[start : start + batch_size]
                for start in range(0, len(rows), batch_size)
            )


@dataclass(frozen=True)
class WhiteningModel:
    """The mean, principal ``axes`` and total variance fitted on ``count`` vectors."""

    count: int
    mean: CompensatedMean
    axes: Eigenpairs
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [float(variance / self.total_variance) for variance in self.axes.values]

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Replace each ``vector`` with its whitened components, leaving other columns unchanged.

        The input need not be the training data. Rows whose vector is null or contains a null or
        non-finite entry are dropped. The rest are truncated or zero-padded to the fitted dimension.
        """
        mean = self.mean
        projection = self.axes.vectors / np.sqrt(self.axes.values)
        dimension = len(projection)
        truncated = F.slice(F.col("vector").cast("array<double>"), 1, dimension)
        valid_vectors = vectors.where(IS_FINITE_SQL).withColumn("vector", truncated)
        output_field = StructField("vector", ArrayType(DoubleType()))
        schema = StructType([*valid_vectors.drop("vector").schema, output_field])
        arrow_schema = to_arrow_schema(schema)

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                whitened = (
                    mean.centred(to_padded_matrix(batch["vector"], dimension))
                    @ projection
                )
                columns = [
                    *batch.drop_columns("vector").columns,
                    to_list_array(whitened),
                ]
                yield pa.record_batch(columns, schema=arrow_schema)

        return valid_vectors.mapInArrow(project, schema)


def fit_whitening(
    vectors: DataFrame, n_components: int, solver_config: SolverConfig = DEFAULT_SEARCH
) -> WhiteningModel:
    """Fit the top ``n_components`` principal axes of the numeric array column ``vector``.

    Rows whose vector is null or contains a null or non-finite entry are ignored. Duplicates are
    kept. Shorter vectors, including empty ones, are zero-padded to the longest. Axes with equal
    variance form an arbitrary orthonormal basis of their eigenspace. Zero-variance axes cannot be
    whitened and are dropped, so an empty or constant table yields no components.
    Other columns are not read.
    """
    covariance = Covariance(vectors)
    eigenpairs = find_leading_eigenpairs(
        covariance.times, covariance.dimension, n_components, solver_config
    )
    nonzero = eigenpairs.values > _ZERO_VARIANCE_TOLERANCE * eigenpairs.values.max(
        initial=0
    )
    axes = Eigenpairs(
        eigenpairs.values[nonzero],
        eigenpairs.vectors[:, nonzero],
        eigenpairs.residuals[nonzero],
    )
    return WhiteningModel(covariance.count, covariance.mean, axes, covariance.trace)


def identity_error(whitened: DataFrame) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity."""
    covariance = Covariance(whitened)
    identity = np.eye(covariance.dimension)
    return float(np.abs(covariance.times(identity) - identity).max(initial=0))


def with_deviation(vectors: DataFrame) -> DataFrame:
    """Add each vector's exact squared distance from the mean, scaled by ``n ** 2``.

    Expects integer vectors of equal length. ``deviation`` is the sum of ``(n * x - S) ** 2``, where
    ``S`` is a dimension's sum over all ``n`` rows. It is null on 64-bit overflow.
    """
    sums = (
        vectors.selectExpr("posexplode(vector) AS (place, x)")
        .groupBy("place")
        .agg(F.expr("count(*) AS n"), F.expr("sum(CAST(x AS decimal(19, 0))) AS total"))
        .collect()
    )
    count = sums[0].n if sums else 0
    # Rewrite n * x - S as n * (x - S div n) - S mod n to keep intermediate values small.
    divmods = [divmod(int(row.total), count) for row in sorted(sums)]
    quotients, remainders = (
        F.lit([pair[i] for pair in divmods]).cast("array<bigint>") for i in (0, 1)
    )
    scaled = F.transform(
        "vector",
        lambda x, i: F.try_subtract(
            F.try_multiply(F.try_subtract(x, quotients[i]), F.lit(count)), remainders[i]
        ),
    )
    zero = F.lit(0).cast("bigint")
    sum_of_squares = F.aggregate(
        scaled, zero, lambda acc, x: F.try_add(acc, F.try_multiply(x, x))
    )
    return vectors.withColumn("deviation", sum_of_squares)
