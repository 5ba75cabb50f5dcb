"""Build the text report: one line of terms and scores per category, then the merged dictionary."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from termsieve.sources.files import write_text_file

REPORT_ORDER = ["section", "category"]


def ranked_term_lists(top_terms: DataFrame) -> DataFrame:
    """Collect each category's top ``k`` terms, in rank order, as ``(category, entries)``."""
    entries = "sort_array(collect_list(struct(term_rank, term, chi2))) AS entries"
    return top_terms.groupBy("category").agg(expr(entries))


def format_category_lines(top_terms: DataFrame) -> DataFrame:
    """Return ``(category, line)`` rows formatted as ``category term:score term:score ...``."""
    # Unlike format_string, format_number rounds the double's exact value half to even.
    # It only misrounds the double nearest 0.00005, which lies just above the midpoint.
    score = "format_number(if(e.chi2 = 5e-5, 1e-4, e.chi2), '0.0000')"
    entries = f"transform(entries, e -> concat(e.term, ':', {score}))"
    return ranked_term_lists(top_terms).selectExpr(
        "category", f"concat_ws(' ', category, {entries}) AS line"
    )


def format_dictionary_line(top_terms: DataFrame) -> DataFrame:
    """Return one ``(line)`` row of all selected terms in code-point order, even for empty input."""
    return top_terms.selectExpr(
        "array_join(sort_array(collect_set(term)), ' ') AS line"
    )


def assemble_report(top_terms: DataFrame) -> DataFrame:
    """Return the report as ``(section, category, line)`` rows, to be sorted by ``REPORT_ORDER``."""
    body = format_category_lines(top_terms).selectExpr(
        "0 AS section", "category", "line"
    )
    footer = format_dictionary_line(top_terms).selectExpr(
        "1 AS section", "'' AS category", "line"
    )
    return body.unionByName(footer)


def write_report(top_terms: DataFrame, path: str) -> None:
    """Write the report for materialized ``top_terms`` to one file, overwriting any existing one."""
    write_text_file(assemble_report(top_terms), REPORT_ORDER, path)
