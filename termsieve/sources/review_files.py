"""Readers for JSON Lines review files with ``category`` and ``reviewText`` fields."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    from_json,
    inline,
    lit,
    replace,
    schema_of_variant,
    struct,
    when,
    xxhash64,
)

from termsieve.sources.files import hidden_subfolders, split_paths
from termsieve.sources.scratch import materialize, release
from termsieve.sources.splits import repartition_if_needed

FILES_PER_DELIVERY = 10_000

# By default the parser treats records with long strings, long numbers or deep nesting as corrupt.
JSON_OF_ANY_SIZE = dict.fromkeys(
    ["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)
)

_ENVELOPE = "items array<struct<category: string, reviewText: string, checksum: string>>, damage string"
_LIKE_OTHER_JSON = r'^(?:[-0-9"\[{]|true\z|false\z|NaN\z|Infinity\z)'
_SOURCE_FILE = "_metadata.file_path AS source_file"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "damage",
    **JSON_OF_ANY_SIZE,
}


def _parse_in_envelope(line: Column, checksum: Column) -> Column:
    """Parse the line as the middle element of an array, between two ``checksum`` sentinels.

    Spark's parser stops after one value and ignores trailing content. It only reaches both
    sentinels if the line contains exactly one JSON value.
    """
    # Spark also accepts +Infinity and -INF as numbers. Unicode-escaping a letter rejects them:
    # the escape is equivalent inside a string and a syntax error outside one.
    line = replace(line, lit("+I"), lit(r"+\u0049"))
    line = replace(line, lit("-INF"), lit(r"-\u0049NF"))
    prefix = concat(lit('{"items":[{"checksum":"'), checksum, lit('"},'))
    suffix = concat(lit(',{"checksum":"'), checksum, lit('"}]}'))
    return from_json(concat(prefix, line, suffix), _ENVELOPE, _STRICT_JSON)


def _string_field(field_name: str) -> Column:
    """Return a field of the parsed line if it is a JSON string, otherwise ``''``.

    Spark parses 0 and "0" to the same string, so the few ambiguous lines are reparsed to check
    the type.
    """
    value = col("items")[1][field_name]
    variant_value = from_json("line", f"{field_name} variant", JSON_OF_ANY_SIZE)[
        field_name
    ]
    is_string = schema_of_variant(variant_value) == "STRING"
    return when(~value.rlike(_LIKE_OTHER_JSON) | is_string, value).otherwise("")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` and add ``status``, ``category`` and ``review_text`` columns.

    The status is ``blank``; ``malformed`` if the line is not exactly one JSON object (NaN and
    Infinity are allowed); ``unlabelled`` if its category is not a non-empty string; or
    ``accepted``. Category and text are only set for accepted lines. Non-string text becomes ``''``.
    """
    checksum = xxhash64("line").cast("string")
    is_object = (
        expr("damage IS NULL AND size(items) = 3 AND get(items, 1) IS NOT NULL")
        & (expr("get(items, 0).checksum") == checksum)
        & (expr("get(items, 2).checksum") == checksum)
    )
    fields = struct(
        _string_field("category").alias("label"),
        _string_field("reviewText").alias("text"),
    )
    # A generator blocks predicate pushdown, so downstream filters never cause a line to be reparsed.
    parsed = lines.select("*", inline(array(_parse_in_envelope(col("line"), checksum))))
    decoded = parsed.select(*lines.columns, inline(array(when(is_object, fields))))
    return decoded.selectExpr(
        *lines.columns,
        r"""CASE WHEN label != '' THEN 'accepted'
                 WHEN label = '' THEN 'unlabelled'
                 WHEN btrim(line, ' \t') = '' THEN 'blank'
                 ELSE 'malformed' END AS status""",
        "if(label != '', label, NULL) AS category",
        "if(label != '', text, NULL) AS review_text",
    )


def parse_reviews(lines: DataFrame) -> DataFrame:
    """Parse accepted lines into ``(category, text)`` documents and skip the rest."""
    accepted = classify_lines(lines.select("line")).filter("category IS NOT NULL")
    return accepted.selectExpr("category", "review_text AS text")


def to_ingested_rows(lines: DataFrame) -> DataFrame:
    """Classify lines for storage, retaining the raw ``line`` only for skipped records."""
    return classify_lines(lines).withColumn(
        "line", expr("if(status = 'accepted', NULL, line)")
    )


def with_source_file(text_df: DataFrame) -> DataFrame:
    """Project a batch or streaming text file scan to ``(source_file, line)``."""
    return text_df.selectExpr(_SOURCE_FILE, "value AS line")


def _resolve_input_paths(spark: SparkSession, paths: str | list[str]) -> list[str]:
    roots = split_paths(spark, paths) if isinstance(paths, str) else paths
    return [
        *roots,
        *(folder for path in roots for folder in hidden_subfolders(spark, path)),
    ]


def scan_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read ``(source_file, line)`` rows from files, globs and folders, recursively.

    ``paths`` is a list or a comma-separated string. A missing path raises an error.
    """
    return with_source_file(
        spark.read.text(_resolve_input_paths(spark, paths), recursiveFileLookup=True)
    )


def watch_files(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """Stream ``(source_file, line)`` rows from files arriving in a folder or its subfolders."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return with_source_file(reader.text(path, recursiveFileLookup=True))


def scan_new_files(
    spark: SparkSession, paths: str, known: DataFrame
) -> Iterator[DataFrame]:
    """Yield batches of ``(source_file, line)`` rows from files not listed in ``known``.

    Each batch filters on a bounded list of file names, so Spark prunes the other files without
    opening them.
    """
    input_files = spark.read.load(
        _resolve_input_paths(spark, paths), "binaryFile", recursiveFileLookup=True
    )
    new_files = materialize(
        input_files.selectExpr(_SOURCE_FILE).join(known, "source_file", "left_anti")
    )
    lines, file_col, pending_files = (
        scan_lines(spark, paths),
        col("source_file"),
        new_files,
    )
    while names := [
        name for (name,) in pending_files.orderBy(file_col).take(FILES_PER_DELIVERY)
    ]:
        yield lines.filter(file_col.isin(names))
        pending_files = new_files.filter(file_col > names[-1])
    release(new_files)


def scan_reviews(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read review files with :func:`scan_lines` and return ``(category, text)`` documents."""
    return parse_reviews(repartition_if_needed(scan_lines(spark, paths).select("line")))
