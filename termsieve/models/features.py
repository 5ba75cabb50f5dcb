"""Convert reviews to sparse feature vectors using an indexed term dictionary."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_json, isnotnull
from pyspark.sql.types import StructType

from termsieve.functions.text import MIN_TERM_LENGTH, split_tokens
from termsieve.operators.documents import (
    DOCUMENT_MARKER,
    explode_terms,
    join_term_lookup,
    with_document_marker,
)


def with_idf(dictionary: DataFrame) -> DataFrame:
    """Return ``(term, term_index, idf)`` for each term, where ``idf = ln((n + 1) / (f_t + 1))``."""
    return dictionary.selectExpr("term", "term_index", "ln((n + 1) / (f_t + 1)) AS idf")


def weigh_terms(reviews: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Compute TF-IDF features for distinct reviews using a materialized IDF dictionary.

    Replaces ``text`` with three arrays: ``indexes`` (matching term indices in ascending order),
    ``tfs`` (term frequencies) and ``weights`` (L2-normalized TF-IDF values). All three are empty
    if the review contains no dictionary terms.
    """
    keys = [name for name in reviews.columns if name != "text"]
    entry_expr = (
        "if(term_index IS NULL, NULL, struct(term_index, tf, tf * idf AS value))"
    )
    tokens = explode_terms(
        reviews, with_document_marker(split_tokens("text", MIN_TERM_LENGTH))
    )
    return (
        join_term_lookup(tokens, dictionary)
        .filter(isnotnull("term_index") | (col("term") == DOCUMENT_MARKER))
        .groupBy(*keys, "term_index", "idf")
        .agg(expr("count(*) AS tf"))
        .groupBy(*keys)
        .agg(expr(f"sort_array(collect_list({entry_expr})) AS entries"))
        # Use a generator so the norm is not recomputed for every weight.
        .selectExpr(
            "*",
            "explode(array(aggregate(entries.value, 0D, (s, v) -> s + v * v))) AS sum",
        )
        .selectExpr(
            *keys,
            "entries.term_index AS indexes",
            "entries.tf AS tfs",
            "transform(entries.value, value -> value / sqrt(sum)) AS weights",
        )
    )


def sparse_vector(size: int, values_col: str = "weights") -> Column:
    """Build an MLlib sparse vector column named ``features`` from ``indexes`` and ``values_col``.

    Spark has no built-in function for this, but ``from_json`` can build vectors within the JVM.
    """
    vector_expr = f"struct(0Y AS type, {size} AS size, indexes AS indices, {values_col} AS values)"
    schema = StructType().add("vector", VectorUDT())
    parsed = from_json(expr(f"to_json(struct({vector_expr} AS vector))"), schema)
    return parsed["vector"].alias("features", metadata={"ml_attr": {"num_attrs": size}})
