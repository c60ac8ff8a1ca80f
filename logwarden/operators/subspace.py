"""Truncated PCA and reconstruction residuals for sparse vectors.

The covariance matrix is never materialized. Each pass over the vectors multiplies it by a block
of directions, and the products extend the search subspace (block Lanczos). Memory scales with the
number of dimensions times the subspace size, rather than quadratically in the dimensions.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_INITIAL_BLOCK_SIZE = 128
_ROWS_PER_CHUNK = 128
_TOLERANCE = 1e-11

# (record batch, indices of its active dimensions, dense matrix of values in those dimensions)
_Chunk = tuple[pa.RecordBatch, np.ndarray, np.ndarray]


def compute_subspace_residuals(
    vectors_df: DataFrame, num_dims: int, variance_ratio: float
) -> tuple[int, DataFrame]:
    """Return the number of components needed to explain ``variance_ratio``, and the residuals.

    ``vectors_df`` is read several times. It has ``id``, ``weight`` and ``entries``, an array of
    (``index``, ``value``) structs. The ``residual`` for each ``id`` is the centered vector's
    squared distance from the span of the components.
    """
    total_weight, num_vectors = vectors_df.agg(F.sum("weight"), F.count("*")).first()
    if num_vectors < 2:
        return 0, vectors_df.select("id", F.lit(0.0).alias("residual"))
    weighted_value = F.col("value") * F.col("weight") / total_weight
    moments_df = (
        vectors_df.select("weight", F.inline("entries"))
        .groupBy("index")
        .agg(F.sum(weighted_value), F.sum(weighted_value * F.col("value")))
    )
    indices, first_moment, second_moment = (
        column.to_numpy() for column in moments_df.toArrow().columns
    )
    mean = np.bincount(indices, first_moment, num_dims)

    def multiply_covariance(directions: np.ndarray) -> np.ndarray:
        return _multiply_gram_matrix(vectors_df, directions) / total_weight - np.outer(
            mean, mean @ directions
        )

    target_variance = (variance_ratio - 1e-12) * (second_moment - first_moment**2).sum()
    components = _find_principal_components(
        multiply_covariance, num_dims, target_variance
    )
    projected_mean = mean @ components

    def compute_residuals(chunks: Iterable[_Chunk]) -> Iterator[pa.RecordBatch]:
        for batch, active_dims, matrix in chunks:
            sq_norm = (matrix * (matrix - 2 * mean[active_dims])).sum(
                axis=1
            ) + mean @ mean
            projected_sq_norm = (
                (matrix @ components[active_dims] - projected_mean) ** 2
            ).sum(axis=1)
            yield pa.record_batch(
                {"id": batch["id"], "residual": sq_norm - projected_sq_norm}
            )

    schema = vectors_df.select(
        "id", F.lit(None).cast("double").alias("residual")
    ).schema
    return components.shape[1], _map_chunks(
        vectors_df, compute_residuals, schema.toDDL()
    )


def _find_principal_components(
    multiply_covariance: Callable[[np.ndarray], np.ndarray],
    num_dims: int,
    target_variance: float,
) -> np.ndarray:
    """Expand the subspace until the top eigenvectors converge and explain ``target_variance``."""
    sample_normal = np.random.default_rng(0).standard_normal
    basis = cov_basis = cov_block = np.empty((num_dims, 0))
    while True:
        # Random directions recover eigenvectors of repeated eigenvalues, which products alone miss.
        candidates = np.hstack(
            [basis, cov_block, sample_normal((num_dims, _INITIAL_BLOCK_SIZE))]
        )[:, :num_dims]
        block = np.linalg.qr(candidates).Q[:, basis.shape[1] :]
        cov_block = multiply_covariance(block)
        basis, cov_basis = np.hstack([basis, block]), np.hstack([cov_basis, cov_block])

        eigvals, eigvecs = (
            np.flip(part, -1) for part in np.linalg.eigh(basis.T @ cov_basis)
        )
        num_components = 1 + int((eigvals.cumsum() < target_variance).sum())
        components = basis @ eigvecs[:, :num_components]
        error = np.abs(
            cov_basis @ eigvecs[:, :num_components]
            - components * eigvals[:num_components]
        ).max()
        converged = num_components <= len(eigvals) and error <= _TOLERANCE * eigvals[0]
        if converged or len(eigvals) == num_dims:
            return components


def _multiply_gram_matrix(vectors_df: DataFrame, directions: np.ndarray) -> np.ndarray:
    """Return the weighted sum of ``outer(x, x) @ directions`` over all vectors ``x``."""

    def compute_partial_sums(chunks: Iterable[_Chunk]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(directions.shape)
        for batch, active_dims, matrix in chunks:
            sums[active_dims] += (matrix.T * batch["weight"].to_numpy()) @ (
                matrix @ directions[active_dims]
            )
        flat_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"cell": flat_indices, "part": sums.ravel()[flat_indices]}
        )

    partials_df = _map_chunks(
        vectors_df, compute_partial_sums, "cell bigint, part double"
    )
    flat_indices, sums = (
        c.to_numpy() for c in partials_df.groupBy("cell").sum("part").toArrow().columns
    )
    return np.bincount(flat_indices, sums, directions.size).reshape(directions.shape)


def _map_chunks(
    vectors_df: DataFrame,
    func: Callable[[Iterable[_Chunk]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[_Chunk]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_CHUNK):
                rows = batch.slice(start, _ROWS_PER_CHUNK)
                indices, values = (
                    field.to_numpy() for field in rows["entries"].flatten().flatten()
                )
                active_dims, col_indices = np.unique(indices, return_inverse=True)
                matrix = np.zeros((len(rows), len(active_dims)))
                matrix[
                    pc.list_parent_indices(rows["entries"]).to_numpy(), col_indices
                ] = values
                yield rows, active_dims, matrix

    return vectors_df.mapInArrow(lambda batches: func(iter_chunks(batches)), schema)
