"""Chi-square term selection with alternative label, term and document definitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, substring_index

from termsieve.functions.text import distinct_bigrams
from termsieve.operators.counting import (
    Counts,
    attach_corpus_size,
    count_by_category,
    count_term_category,
    count_terms,
    counts_from_table,
    relabel,
)
from termsieve.operators.documents import explode_terms, remove_stopwords
from termsieve.operators.selection import DEFAULT_TOP_K, select, select_terms
from termsieve.sources.count_files import parse_counts
from termsieve.sources.splits import repartition_if_needed
from termsieve.sources.stopwords import scan_stopwords
from termsieve.sources.tables import load_documents, load_stopwords, read_table


def top_terms_of_table(
    spark: SparkSession,
    table_path: str,
    text: str,
    label: str,
    stopword_path: str | None = None,
    k: int = DEFAULT_TOP_K,
    many_labels: bool = False,
) -> DataFrame:
    """Run term selection on any Parquet table, using the given ``text`` and ``label`` columns."""
    df = repartition_if_needed(spark.read.parquet(table_path))
    stopwords = scan_stopwords(spark, stopword_path)
    return select_terms(
        df, text, label, k=k, stopwords=stopwords, many_labels=many_labels
    )


def top_terms_by_language(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` terms per language in the ``documents`` table."""
    selected_terms = select_terms(
        repartition_if_needed(read_table(spark, data_dir, "documents")),
        "text",
        "lang",
        k=k,
    )
    return selected_terms.selectExpr(
        "category AS lang", "term", "term_rank", "a", "chi2"
    )


def top_terms_joined_labels(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_TOP_K,
    label_names: Sequence[str] = ("quality", "toxic"),
) -> DataFrame:
    """Select terms for each given integer column of ``labels``, skipping rows where it is null.

    Terms are counted once per combination of labels, then the counts are unpivoted by label.
    """
    labels = read_table(spark, data_dir, "labels").dropna(how="all", subset=label_names)
    documents = (
        repartition_if_needed(read_table(spark, data_dir, "documents"))
        .join(labels, "doc_id")
        .select(struct(*label_names).alias("category"), "text")
    )
    stack_args = ", ".join(f"'{name}', category.`{name}`" for name in label_names)

    def unpivot_labels(counts_df: DataFrame) -> DataFrame:
        stack_expr = (
            f"stack({len(label_names)}, {stack_args}) AS (label_name, category)"
        )
        return counts_df.selectExpr("* EXCEPT (category)", stack_expr).filter(
            "category IS NOT NULL"
        )

    counts = relabel(count_terms(documents), unpivot_labels, within=["label_name"])
    return select(counts, k).selectExpr(
        "label_name", "category AS label_value", "term", "term_rank", "chi2"
    )


def top_terms_by_product(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` terms per product, scored against all other reviews in any category."""
    selected_terms = select_terms(
        repartition_if_needed(read_table(spark, data_dir, "reviews")),
        "review_text",
        "product_id",
        k=k,
        stopwords=load_stopwords(spark, data_dir),
        many_labels=True,
    )
    return selected_terms.selectExpr(
        "category AS product_id", "term", "term_rank", "a", "chi2"
    )


def department_top_terms(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Select terms per department by rolling up the stored category counts, without reading text.

    Categories without a department are excluded from the corpus.
    """
    departments = read_table(spark, data_dir, "category_departments").filter(
        "department != ''"
    )

    def map_to_department(counts_df: DataFrame) -> DataFrame:
        return counts_df.join(departments, "category").withColumn(
            "category", col("department")
        )

    stored_counts = counts_from_table(
        parse_counts(read_table(spark, data_dir, "count_lines"))
    )
    selected_terms = select(relabel(stored_counts, map_to_department), k)
    return selected_terms.selectExpr(
        "category AS department", "term", "term_rank", "a", "chi2"
    )


def rating_terms_per_category(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` terms per star rating, treating each category as a separate corpus."""
    documents = (
        load_documents(spark, data_dir, "rating")
        .filter("rating BETWEEN 1 AND 5")
        .selectExpr("category AS corpus", "rating AS category", "text")
    )
    ranked = select(
        count_terms(documents, load_stopwords(spark, data_dir), within=["corpus"]), k
    )
    return ranked.select("corpus", "category", "term", "term_rank", "a", "chi2").toDF(
        "category", "rating", "term", "term_rank", "a", "chi2"
    )


def top_bigrams(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` bigrams per category, excluding those that contain a stopword."""
    counts = count_terms(load_documents(spark, data_dir), terms=distinct_bigrams())
    stopwords = load_stopwords(spark, data_dir)
    pairs = remove_stopwords(counts.pairs, stopwords, substring_index("term", " ", 1))
    pairs = remove_stopwords(pairs, stopwords, substring_index("term", " ", -1))
    return select(Counts(pairs, counts.sizes), k).selectExpr(
        "category", "term AS bigram", "term_rank AS bigram_rank", "a", "chi2"
    )


def top_terms_pooled_by_reviewer(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Select terms counting each reviewer once per category, so spam cannot inflate term counts.

    Each anonymous review counts separately. A reviewer's reviews are never concatenated: distinct
    terms stay in separate rows, so high-volume reviewers are spread across tasks without skew.
    """
    reviews = load_documents(spark, data_dir, "reviewer_id").selectExpr(
        "category",
        "nullif(reviewer_id, '') AS account",
        "if(reviewer_id != '', NULL, review_id) AS anonymous_review",
        "text",
    )
    pairs = count_term_category(explode_terms(reviews).distinct())
    sizes = attach_corpus_size(count_by_category(reviews.drop("text").distinct()))
    counts = Counts(remove_stopwords(pairs, load_stopwords(spark, data_dir)), sizes)
    return select(counts, k).select("category", "term", "term_rank", "a", "chi2")
