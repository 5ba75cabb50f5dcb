"""K-means on sparse vectors, with the centroids stored in a DataFrame."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, nvl, zip_with

from termsieve.models.term_table import Entries, map_entries, random_rows, sum_per_term
from termsieve.sources.scratch import release, supersede


def _nearest_centroids(entries: Entries, squares: np.ndarray) -> np.ndarray:
    """Return each vector's nearest centroid for the current and previous iterations.

    ``squares`` holds the squared norms of both centroid sets, ordered as in the centroid table.
    """
    dot_products = entries.sum_per_vector(entries.values[:, None] * entries.rows)
    return (
        (squares - 2 * dot_products.reshape(-1, *squares.shape))
        .round(12)
        .argmin(axis=2)
        .T
    )


def _reassign(entries: Entries, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's contribution to its cluster, plus cluster sizes and new-member counts."""
    current, previous = _nearest_centroids(entries, squares)
    membership = current[:, None] == np.arange(squares.shape[1])
    counts = np.array(
        [membership.sum(axis=0), membership[current != previous].sum(axis=0)]
    )
    return membership[entries.owner] * entries.values[:, None], counts


def k_means(
    vectors: DataFrame, vocab_size: int, k: int, seed: int = 0, unsettled: float = 0.02
) -> DataFrame:
    """Cluster materialized, non-empty vectors and return ``(review_id, category, cluster_id)``.

    Centroids are initialized as random directions over ``vocab_size`` terms. Iteration stops only
    when the measured fraction of vectors nearer to another cluster's mean is at most ``unsettled``.
    """
    centroids = random_rows(vectors, vocab_size, 2 * k, seed)
    num_weights = vocab_size * 2 * k
    squares, has_means = np.zeros((2, k)), False
    while True:
        reassign = partial(_reassign, squares=squares)
        sums, (sizes, reassigned) = sum_per_term(
            vectors, centroids, num_weights, k, reassign
        )
        if has_means and reassigned.sum() <= unsettled * sizes.sum():
            break
        divisors = lit(np.maximum(sizes, 1).tolist())
        means = zip_with("sums", divisors, lambda total, count: total / count)
        updated_row = concat(nvl(means, lit([0.0] * k)), F.slice("row", 1, k)).alias(
            "row"
        )
        joined = centroids.join(sums.toDF("term_index", "sums"), "term_index", "left")
        centroids = supersede(centroids, joined.select("term_index", updated_row))
        has_means = True
        release(sums)
        sq_norms = centroids.selectExpr(
            *(f"sum(row[{j}] * row[{j}])" for j in range(k))
        ).first()
        squares = np.array([np.where(sizes > 0, sq_norms, np.inf), squares[0]])
    release(sums)

    def assign_clusters(entries: Entries) -> pa.RecordBatch:
        reviews = entries.vectors.select(["review_id", "category"])
        return reviews.append_column(
            "cluster_id", np.int32(_nearest_centroids(entries, squares)[1])
        )

    schema = "review_id bigint, category string, cluster_id int"
    return map_entries(vectors, centroids, num_weights, assign_clusters, schema)
