"""Helpers for synthetic text and DataFrames whose extra columns collide with operator columns."""

import random

from pyspark.sql.functions import lit

CONFLICTING_COLUMNS = """at block count cut draw group host id key label n_shingles n_tokens node original rank
    root row score seen shared span templates trains vector window words""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "\x00",
    "É é İ ß 字 🎲 x y",
    "x" * 70_000,
]


def words(
    draw: random.Random, count: int, letters: str = "abcdefghilmnoprstu"
) -> list[str]:
    return ["".join(draw.choices(letters, k=draw.randint(2, 10))) for _ in range(count)]


def sentence(draw: random.Random, n_words: int = 9, **kwargs) -> str:
    return " ".join(words(draw, n_words, **kwargs)).capitalize() + "."


def prose(draw: random.Random, n_sentences: int = 8, **kwargs) -> str:
    return " ".join(sentence(draw, **kwargs) for _ in range(n_sentences))


def table(spark, rows, schema):
    extra_cols = {
        name: lit(f"own {name}")
        for name in CONFLICTING_COLUMNS
        if f" {name} " not in f" {schema}"
    }
    return spark.createDataFrame(list(rows), schema).withColumns(extra_cols)


def documents(spark, rows):
    return table(spark, rows, "doc_id long, text string")


def assert_columns_preserved(result, docs):
    assert result.dtypes == docs.dtypes
    assert all(
        row[name] == f"own {name}"
        for row in result.collect()
        for name in CONFLICTING_COLUMNS
    )
