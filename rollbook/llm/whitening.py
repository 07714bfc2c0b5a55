"""PCA whitening: centre embeddings, project onto principal components and scale to unit variance.

Spark sums the vectors, then the outer products of the centred vectors. Only these aggregates are
collected to the driver, and their size depends only on the dimension. ``spectral`` computes the
components, and the resulting matrix is broadcast to whiten any number of rows in a single scan.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    forall,
    lit,
    posexplode_outer,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zip_with,
)
from pyspark.sql.types import IntegralType

from rollbook.llm.batches import Batches, make_arrow_udf, map_batches
from rollbook.llm.spectral import leading_eigenpairs
from rollbook.llm.supervision import from_npz, to_npz

# Eigenvalues below this fraction of the total variance are indistinguishable from rounding error.
_VARIANCE_TOLERANCE = 1e-13
_MAX_ENTRIES_PER_CHUNK = 1 << 21


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on ``count`` vectors. ``sums`` is exact for integer vectors.

    The columns of ``components`` are unit eigenvectors of the population covariance matrix, and
    ``variances`` holds the corresponding eigenvalues in descending order.
    """

    count: int
    sums: tuple[int | float, ...]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @cached_property
    def mean(self) -> np.ndarray:
        return _mean(self.sums, self.count)

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component."""
        return self.variances / self.total_variance

    def whiten(self, spark: SparkSession, vector: Column | str = "vector") -> Column:
        """Return the whitened vector as an array, or null if any element is null or non-finite."""
        broadcast_model = spark.sparkContext.broadcast(self)
        whiten_udf = make_arrow_udf(
            spark,
            lambda vectors: broadcast_model.value._lists(vectors),
            "array<double>",
        )
        return whiten_udf(when(is_finite(vector), _to_column(vector)))

    def identity_error(self, vectors: DataFrame, column: str = "vector") -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity.

        The error is near zero on the training data and measures drift on other data.
        """
        width = len(self.variances)
        covariance = _compute_covariance(
            _select_finite_vectors(vectors, column),
            len(self.sums),
            self._project,
            width,
        )
        return float(np.abs(covariance - np.eye(width)).max(initial=0))

    def to_bytes(self) -> bytes:
        totals = json.dumps([self.count, self.sums, self.total_variance])
        return to_npz(
            totals=totals, components=self.components, variances=self.variances
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> WhiteningModel:
        arrays = from_npz(content)
        count, sums, total_variance = json.loads(arrays["totals"].item())
        return cls(
            count,
            tuple(sums),
            arrays["components"],
            arrays["variances"],
            total_variance,
        )

    def _project(self, matrix: np.ndarray) -> np.ndarray:
        return (matrix - self.mean) @ self.components / np.sqrt(self.variances)

    def _lists(self, vectors: pa.Array) -> pa.Array:
        whitened = self._project(_to_matrix(vectors, len(self.sums)))
        offsets = np.arange(len(vectors) + 1) * len(self.variances)
        return pa.ListArray.from_arrays(
            offsets, whitened.ravel(), mask=vectors.is_null()
        )


def fit_whitening(
    vectors: DataFrame, num_components: int | None = None, column: str = "vector"
) -> WhiteningModel:
    """Fit the top ``num_components`` principal components (default: all) of an array column.

    The input is scanned twice. Null vectors and vectors with a null or non-finite element are
    dropped. Duplicates are kept, and short or empty vectors are zero-padded. Zero-variance
    directions cannot be whitened and are omitted, so empty or constant input yields no components.
    Directions of equal variance get an arbitrary orthogonal basis. Other columns are ignored.
    """
    if num_components is not None and num_components < 1:
        raise ValueError("components must be positive")
    valid_vectors = _select_finite_vectors(vectors, column)
    count, sums = _compute_count_and_sums(valid_vectors)
    mean, dimensions = _mean(sums, count), len(sums)
    covariance = _compute_covariance(
        valid_vectors, dimensions, lambda matrix: matrix - mean, dimensions
    )
    variances, eigenvectors = leading_eigenpairs(
        covariance, num_components or dimensions
    )
    total_variance = float(np.trace(covariance))
    has_variance = variances > _VARIANCE_TOLERANCE * total_variance
    return WhiteningModel(
        count,
        sums,
        eigenvectors[:, has_variance],
        variances[has_variance],
        total_variance,
    )


def squared_deviation(vector: Column | str, model: WhiteningModel) -> Column:
    """Return the exact sum of ``(count * x - sum) ** 2`` for an integer vector.

    This is the squared distance from the mean times ``count ** 2``. It is null on long overflow.
    """
    quotients, remainders = (
        lit([divmod(total, model.count)[i] for total in model.sums]).cast("array<long>")
        for i in range(2)
    )
    zero = lit(0).cast("long")

    def scale_difference(x: Column, quotient: Column) -> Column:
        difference = try_subtract(coalesce(x, zero), coalesce(quotient, zero))
        return try_multiply(difference, lit(model.count))

    deviations = zip_with(
        zip_with(vector, quotients, scale_difference),
        remainders,
        lambda scaled, remainder: try_subtract(scaled, coalesce(remainder, zero)),
    )
    return aggregate(deviations, zero, lambda acc, x: try_add(acc, try_multiply(x, x)))


def is_finite(vector: Column | str) -> Column:
    return forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)


def _select_finite_vectors(vectors: DataFrame, column: str) -> DataFrame:
    return vectors.select(col(column).alias("vector")).where(is_finite("vector"))


def _compute_count_and_sums(vectors: DataFrame) -> tuple[int, tuple[int | float, ...]]:
    """Return the number of vectors and the sum of each dimension."""
    is_integral = isinstance(
        vectors.schema["vector"].dataType.elementType, IntegralType
    )
    sql_type, python_type = (
        ("decimal(38, 0)", int) if is_integral else ("double", float)
    )
    exploded = vectors.select(posexplode_outer("vector"))
    totals = (
        exploded.groupBy("pos")
        .agg(F.count("*"), F.sum(col("col").cast(sql_type)))
        .collect()
    )
    # An empty vector explodes to one row with a null position, so count both null and 0.
    count = sum(num_rows for position, num_rows, _ in totals if not position)
    sums = sorted(
        (position, total) for position, _, total in totals if position is not None
    )
    return count, tuple(python_type(total) for _, total in sums)


def _compute_covariance(
    vectors: DataFrame,
    dimensions: int,
    centred: Callable[[np.ndarray], np.ndarray],
    width: int,
) -> np.ndarray:
    """Compute the covariance matrix of the vectors after applying ``centred``.

    ``centred`` maps each vector to ``width`` approximately centred values. A constant 1 is
    prepended so that the outer products also yield the count and the residual mean.
    """
    partition_fn = partial(_sum_outer_products, dimensions, centred, width)
    partial_sums = map_batches(vectors, partition_fn, "cell long, product double")
    totals = (
        partial_sums.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    )
    moments = np.zeros((width + 1, width + 1))
    moments.flat[totals["cell"].to_numpy()] = totals["product"].to_numpy()
    moments = (moments + np.triu(moments, 1).T) / max(moments[0, 0], 1)
    return moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])


def _sum_outer_products(
    dimensions: int,
    centred: Callable[[np.ndarray], np.ndarray],
    width: int,
    batches: Batches,
) -> Batches:
    """Yield the upper triangle of the sum of outer products for one partition."""
    products = np.zeros((width + 1, width + 1))
    chunk_rows = _MAX_ENTRIES_PER_CHUNK // (dimensions + 1) + 1
    for batch in batches:
        for start in range(0, len(batch), chunk_rows):
            values = centred(
                _to_matrix(batch["vector"][start : start + chunk_rows], dimensions)
            )
            values = np.column_stack([np.ones(len(values)), values])
            products += values.T @ values
    cells = np.flatnonzero(np.triu(products))
    yield pa.record_batch({"cell": cells, "product": products.flat[cells]})


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padding or truncating rows to ``dimensions``."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def _mean(sums: tuple[int | float, ...], count: int) -> np.ndarray:
    return np.array([total / count for total in sums])


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column
