"""Weekly event-time counts of the selected terms.

Late records are identified from each review's event and arrival timestamps rather than a
watermark, so the result is independent of arrival order. Each micro-batch appends partial counts
that are aggregated on read, so the query is stateless and the latest weeks are never delayed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from termsieve.operators.counting import count_by_category, count_term_category
from termsieve.operators.documents import explode_terms, filter_labelled
from termsieve.sources.tables import as_documents
from termsieve.sources.versions import VersionedStore
from termsieve.streaming.batches import start_versioned

MAX_DELAY_HOURS = 168


def start_weekly_counts(
    reviews: DataFrame,
    selected_terms: DataFrame,
    output: str,
    max_delay_hours: int = MAX_DELAY_HOURS,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that counts the stored ``selected_terms`` in reviews per week.

    Weeks are based on ``reviewed_at`` and start on Monday. Undated reviews and those received
    more than ``max_delay_hours`` late are written to ``set_aside`` instead of being counted.
    """
    reason = f"""CASE WHEN reviewed_at IS NULL THEN 'undated'
        WHEN received_at > reviewed_at + INTERVAL {max_delay_hours} HOURS THEN 'late' END"""
    documents = filter_labelled(as_documents(reviews, "reviewed_at", "received_at"))

    def write_batch(batch_df: DataFrame, batch_dir: str) -> None:
        batch_df.filter("reason IS NOT NULL").write.parquet(f"{batch_dir}/set_aside")
        valid_df = batch_df.filter("reason IS NULL").selectExpr(
            "trunc(date(reviewed_at), 'week') AS week_start", "category", "text"
        )
        matched_df = explode_terms(valid_df).join(
            selected_terms, ["category", "term"], "left_semi"
        )
        count_term_category(matched_df, ["week_start"]).write.parquet(
            f"{batch_dir}/pairs"
        )
        count_by_category(valid_df, ["week_start"]).write.parquet(f"{batch_dir}/sizes")

    return start_versioned(
        documents.withColumn("reason", expr(reason)), output, write_batch, interval
    )


def weekly_counts(spark: SparkSession, output: str) -> DataFrame:
    """Return ``(week_start, category, term, a, n_c)`` as of the last completed batch."""
    store = VersionedStore(spark, output)
    versions = store.numbers()
    keys = ["week_start", "category"]
    pairs = (
        store.read_all("pairs", versions)
        .groupBy(*keys, "term")
        .agg(expr("sum(a) AS a"))
    )
    sizes = (
        store.read_all("sizes", versions).groupBy(*keys).agg(expr("sum(n_c) AS n_c"))
    )
    return pairs.join(sizes, keys)


def set_aside(spark: SparkSession, output: str) -> DataFrame:
    """Return the documents excluded from the counts, with their ``reason``: late or undated."""
    return VersionedStore(spark, output).read_all("set_aside")
