"""Compare categories by their term profiles (the document frequency of each term)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from termsieve.operators.contrasts import number_categories
from termsieve.operators.gram import gram_matrix
from termsieve.operators.joins import join_skewed
from termsieve.operators.scoring import attach_term_total
from termsieve.sources.scratch import materialize, release, supersede

MAX_DENSE_CATEGORIES = 2000
MIN_INERTIA = 1e-12

_EXTRA_AXES = 2
_RESIDUAL_TOLERANCE = 1e-11


def profile_gram_matrix(entries: DataFrame) -> DataFrame:
    """Compute the Gram matrix of category profiles from ``(category_no, term, value)`` entries."""
    by_term = entries.groupBy("term").agg(
        expr(
            "sort_array(collect_list(struct(category_no, double(value) AS value))) AS entries"
        )
    )
    row_exprs = [
        "entries.category_no AS columns",
        "entries.value AS values",
        "1L AS copies",
    ]
    return gram_matrix(by_term.selectExpr(*row_exprs))


def _dense_eigenpairs(
    entries: DataFrame, categories: DataFrame, axes: int
) -> DataFrame:
    """Compute leading eigenpairs on the driver. Callers must ensure the matrix fits in memory."""
    sqrt_mass = np.sqrt(categories.toArrow().sort_by("category_no")["mass"].to_numpy())
    n_categories = len(sqrt_mass)
    cells = profile_gram_matrix(entries).select("i", "j", "dot")
    i, j, dot = (column.to_numpy() for column in cells.toArrow().columns)
    matrix = np.zeros((n_categories, n_categories))
    matrix[i - 1, j - 1] = matrix[j - 1, i - 1] = dot
    inertias, vectors = np.linalg.eigh(matrix - np.outer(sqrt_mass, sqrt_mass))
    inertias = inertias[::-1][:axes]
    vectors = vectors.T[::-1][:axes]
    # Eigenvector signs are arbitrary; normalize them so that axes do not flip between runs.
    vectors = vectors * np.copysign(1, (vectors**3).sum(axis=1, keepdims=True))
    eigenpairs = {
        "category_no": np.tile(np.arange(1, n_categories + 1), len(inertias)),
        "axis": np.repeat(
            np.arange(1, len(inertias) + 1, dtype=np.int32), n_categories
        ),
        "inertia": np.repeat(inertias, n_categories),
        "entry": vectors.ravel(),
    }
    return cells.sparkSession.createDataFrame(pa.table(eigenpairs))


def _as_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["row"].flatten().to_numpy().reshape(len(batch), -1)


def _inner_products(vectors: DataFrame) -> np.ndarray:
    """Compute the pairwise column inner products of a tall matrix ``(category_no, row)``."""

    def compute_partial_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in map(_as_matrix, batches):
            products = (rows.T @ rows).ravel()
            yield pa.record_batch({"cell": np.arange(len(products)), "dot": products})

    sums = (
        vectors.mapInArrow(compute_partial_products, "cell long, dot double")
        .groupBy("cell")
        .sum("dot")
    )
    products = np.array([dot for _, dot in sorted(sums.collect())])
    return products.reshape(-1, round(len(products) ** 0.5))


def _right_multiply(vectors: DataFrame, weights: np.ndarray) -> DataFrame:
    """Right-multiply a tall distributed matrix by a small local matrix."""

    def multiply_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(
                1, "row", pa.array(list(_as_matrix(batch) @ weights))
            )

    return vectors.mapInArrow(multiply_batches, "category_no long, row array<double>")


def _prepend_gram_product(
    entries: DataFrame, vectors: DataFrame, n_cols: int
) -> DataFrame:
    """Prepend the product of the Gram matrix and the first ``n_cols`` columns of ``vectors``.

    The product is computed directly from ``entries``, without forming the Gram matrix.
    """
    row_sum = expr(
        f"array({', '.join(f'sum(value * row[{j}])' for j in range(n_cols))}) AS row"
    )
    by_term = entries.join(vectors, "category_no").groupBy("term").agg(row_sum)
    gram_product = entries.join(by_term, "term").groupBy("category_no").agg(row_sum)
    joined = vectors.join(gram_product.withColumnRenamed("row", "image"), "category_no")
    return joined.selectExpr("category_no", "concat(image, row) AS row")


def _orthonormalization_weights(products: np.ndarray) -> np.ndarray:
    """Return weights that orthonormalize the columns against the first, which is a unit vector."""
    projections = products[0, 1:]
    scale = np.maximum(np.diag(products)[1:], 1e-100) ** -0.5
    gram = (products[1:, 1:] - np.outer(projections, projections)) * np.outer(
        scale, scale
    )
    eigvals, eigvecs = np.linalg.eigh(gram)
    is_nonzero = eigvals > 1e-10
    weights = scale[:, None] * eigvecs[:, is_nonzero] / np.sqrt(eigvals[is_nonzero])
    return np.vstack([-projections @ weights, weights])


def _iterative_eigenpairs(
    entries: DataFrame, categories: DataFrame, axes: int
) -> DataFrame:
    """Compute the leading eigenpairs with a distributed, matrix-free solver.

    Uses LOBPCG (Knyazev, 2001). Each iteration takes the leading Ritz vectors in the span of the
    previous vectors, their residuals and their search directions. ``subspace`` holds these as
    columns after the trivial axis. There is no iteration limit: the loop runs until the residual of
    every requested vector is within tolerance.
    """
    entries = materialize(entries)
    block_size = axes + _EXTRA_AXES
    random_init = (
        f"transform(sequence(1, {3 * block_size}), j -> hash(category_no, j) / 2e9)"
    )
    state = subspace = categories.selectExpr(
        "category_no", f"array(sqrt(mass)) || {random_init} AS row"
    )
    products = _inner_products(subspace)
    while True:
        weights = _orthonormalization_weights(products)
        if not (rank := weights.shape[1]):
            return subspace.limit(0).selectExpr(
                "category_no", "1 axis", "0D inertia", "0D entry"
            )
        state = supersede(
            state, _right_multiply(subspace, np.hstack([weights, np.eye(len(weights))]))
        )
        state = supersede(state, _prepend_gram_product(entries, state, rank))
        gram_product, basis, previous = np.hsplit(
            np.eye(2 * rank + len(weights)), [rank, 2 * rank]
        )

        products = basis.T @ _inner_products(state)
        inv_cholesky = np.linalg.inv(np.linalg.cholesky(products @ basis)).T
        inertias, eigvecs = np.linalg.eigh(
            inv_cholesky.T @ products @ gram_product @ inv_cholesky
        )
        inertias, eigvecs = (
            inertias[::-1][:block_size],
            (inv_cholesky @ eigvecs)[:, ::-1][:, :block_size],
        )
        residuals = gram_product @ eigvecs - basis @ eigvecs * inertias
        offset = 1 + len(inertias)
        directions = previous[:, offset:] @ weights[offset:] @ eigvecs
        subspace = _right_multiply(
            state, np.hstack([previous[:, :1], basis @ eigvecs, residuals, directions])
        )
        products, inertias = _inner_products(subspace), inertias[:axes]
        if (
            np.diag(products)[offset : offset + len(inertias)].max()
            <= _RESIDUAL_TOLERANCE**2
        ):
            break
    release(entries)
    rows = [
        f"{axis}, {inertia:.17e}D, row[{axis}]"
        for axis, inertia in enumerate(inertias, 1)
    ]
    stack_expr = f"stack({len(rows)}, {', '.join(rows)}) AS (axis, inertia, entry)"
    return subspace.selectExpr("category_no", stack_expr)


def correspondence_axes(
    pairs: DataFrame, axes: int, max_dense: int = MAX_DENSE_CATEGORIES
) -> DataFrame:
    """Run correspondence analysis on materialized ``pairs``.

    The standardised residual matrix ``S`` is dense, with one column per term. However, ``S S^T`` is
    the Gram matrix of the sparse, scaled counts minus an outer product, and has only one row and
    column per category. Its eigenvalues are the inertias.
    Returns ``(category, axis, mass, inertia, coordinate)``.
    """
    totals = pairs.groupBy("category").agg(expr("sum(a) AS total"))
    mass = col("total") / totals.selectExpr("sum(total)").scalar()
    categories = number_categories(totals.withColumn("mass", mass))
    numbered = join_skewed(
        attach_term_total(pairs), categories, ["category"], "total", "term"
    )
    entries = numbered.selectExpr(
        "category_no", "term", "a / sqrt(double(total) * f_t) AS value"
    )
    solve = (
        _dense_eigenpairs if categories.count() <= max_dense else _iterative_eigenpairs
    )
    return (
        solve(entries, categories, axes)
        .filter(col("inertia") >= MIN_INERTIA)
        .join(categories, "category_no")
        .withColumn("coordinate", expr("entry * sqrt(inertia / mass)"))
        .select("category", "axis", "mass", "inertia", "coordinate")
    )
