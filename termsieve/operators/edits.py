"""Apply a change feed to reviews and incrementally update their counts.

A *review state* is ``(review_id, category, review_text, is_original, is_deleted, stamp)``.
``stamp`` is the ``(edited_at, edit_id)`` of the last applied edit, or null if the review was never
edited. Deleted reviews are kept as tombstones so that a late-arriving edit cannot undo a newer delete.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct

from termsieve.operators.counting import COUNT_KEY, count_table
from termsieve.operators.documents import (
    deduplicate_reviews,
    filter_labelled,
    project_documents,
)

STATE_SCHEMA = """review_id bigint, category string, review_text string, is_original boolean,
    is_deleted boolean, stamp struct<edited_at: timestamp_ntz, edit_id: bigint>"""


def build_initial_states(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews and return their states before any edits are applied."""
    return deduplicate_reviews(
        reviews.select("review_id", "category", "review_text")
    ).selectExpr(
        "review_id",
        "category",
        "review_text",
        "true AS is_original",
        "false AS is_deleted",
        "CAST(NULL AS struct<edited_at: timestamp_ntz, edit_id: bigint>) AS stamp",
    )


def get_latest_per_review(versions: DataFrame) -> DataFrame:
    """Return the latest row per review by ``stamp``, treating a null stamp as the oldest.

    Rows are partially aggregated before the shuffle.
    """
    row = struct(*(name for name in versions.columns if name != "review_id"))
    # max_by skips null ordering values, so wrap the stamp in a struct to include those rows.
    latest = versions.groupBy("review_id").agg(
        max_by(row, struct("stamp")).alias("newest")
    )
    return latest.select("review_id", "newest.*")


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest upsert or delete per review, breaking ties by highest ``edit_id``."""
    return get_latest_per_review(
        edits.filter("edit_kind IN ('upsert', 'delete')").selectExpr(
            "review_id",
            "category",
            "review_text",
            "edit_kind = 'delete' AS is_deleted",
            "struct(CAST(edited_at AS timestamp_ntz) AS edited_at, edit_id) AS stamp",
        )
    )


def compute_state_changes(edits: DataFrame, states: DataFrame) -> DataFrame:
    """Return the states produced by the latest edits, with the previous version in ``replaced``.

    Edits that are not newer than the review's current state are ignored.
    """
    previous_states = states.select("review_id", struct("*").alias("before"))
    return (
        edits.join(previous_states, "review_id", "left")
        .filter("before.stamp IS NULL OR stamp > before.stamp")
        .selectExpr(
            "review_id",
            "category",
            "review_text",
            "coalesce(before.is_original, false) AS is_original",
            "is_deleted",
            "stamp",
            "if(NOT before.is_deleted, struct(before.category, before.review_text), NULL)"
            " AS replaced",
        )
    )


def get_active_reviews(states: DataFrame) -> DataFrame:
    """Return non-deleted reviews with their ``origin``: kept, updated or inserted."""
    origin = """CASE WHEN stamp IS NULL THEN 'kept'
                     WHEN is_original THEN 'updated'
                     ELSE 'inserted' END AS origin"""
    return states.filter("NOT is_deleted").selectExpr(
        "review_id", "category", "review_text", origin
    )


def states_to_documents(states: DataFrame) -> DataFrame:
    """Convert review states to documents, dropping deleted and unlabelled reviews."""
    active = states.filter("NOT is_deleted")
    return filter_labelled(project_documents(active, "review_text", "category"))


def count_deltas(changes: DataFrame, stopwords: DataFrame | None) -> DataFrame:
    """Return a count table of the non-zero deltas caused by the state changes.

    Replaced versions are subtracted and new ones added, so only edited reviews are tokenized.
    """
    retractions = project_documents(
        changes, "replaced.review_text", "replaced.category"
    )
    signed = states_to_documents(changes).withColumn("sign", lit(1))
    signed = signed.unionByName(
        filter_labelled(retractions).withColumn("sign", lit(-1))
    )
    return count_table(signed, stopwords, weight="sign").filter("doc_count != 0")


def count_changes(counts: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return ``old_count``, ``new_count`` and ``delta`` for each key in ``deltas``.

    ``counts`` must already include the deltas.
    """
    return (
        deltas.withColumnRenamed("doc_count", "delta")
        .join(counts, COUNT_KEY, "left")
        .fillna(0, "doc_count")
        .selectExpr(
            *COUNT_KEY,
            "doc_count - delta AS old_count",
            "doc_count AS new_count",
            "delta"
        )
    )
