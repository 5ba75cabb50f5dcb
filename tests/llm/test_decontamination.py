"""Test detection of leaked benchmark items, both verbatim and with substituted values."""

import random

from termsieve.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    mark_contaminated,
)
from termsieve.llm.queries import benchmark_leaks
from tests.compare import assert_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    prose,
    table,
)

# Synthetic benchmark questions.
QUESTION = (
    "{} walks {} {} to the old market every morning and meets {} there. How far has {} walked"
    " after {} days, if the way home is another {} {} long?"
)
ITEMS = [
    (1, QUESTION.format("Tom", 3, "km", "Ann", "Tom", "five", 2, "km")),
    (2, "which of these small birds cannot fly at all"),
    (3, "too short to tell"),
    (4, None),
]


def _benchmark_df(spark, items):
    return table(spark, items, "item_id long, text string")


def test_finds_copies_and_variants_but_ignores_inconsistent_substitutions(
    spark, as_if_large
):
    rng = random.Random(7)
    snippets = {
        1: ITEMS[0][1],
        2: ITEMS[0][1].upper().replace(" ", "\n "),
        3: QUESTION.format(
            "Émile", "12.5", "miles", "Bo", "Émile", "1,200", "ten", "miles"
        ),
        4: QUESTION.format("Mary Lee", 7, "yards", "Al", "Mary", 2, 9, "yards"),
        5: " ".join(ITEMS[0][1].split()[4:17]),
        6: ITEMS[1][1].capitalize() + "?",
        7: QUESTION.format("Bo", 7, "miles", "Al", "Cy", 2, 9, "miles"),
        8: QUESTION.format("Bo", 7, "miles", "Bo", "Bo", 2, 9, "miles"),
        9: QUESTION.format("Bo", 7, "miles", "Al", "Bo", 2, 9, "hours"),
        10: " ".join(ITEMS[0][1].split()[4:12]),
        11: ITEMS[2][1],
    }
    rows = [
        (i, f"{prose(rng, 30 * i**2)} {text} {prose(rng)}")
        for i, text in snippets.items()
    ]
    rows += [rows[0], (None, ITEMS[0][1]), *enumerate(EDGE_CASE_TEXTS, start=20)]
    leaks = find_leaks(documents(spark, rows), _benchmark_df(spark, ITEMS + ITEMS))
    expected = [
        (1, 1, 31, False),
        (2, 1, 31, False),
        (3, 1, 31, True),
        (4, 1, 31, True),
    ]
    assert_rows(leaks.filter("doc_id != 5"), [*expected, (6, 2, 9, False)])
    assert leaks.filter("doc_id = 5").first().matched_tokens >= 13


def test_finds_variants_of_items_that_are_mostly_slots(spark):
    # Synthetic benchmark questions.
    speed = "{} ran {} {} in {} minutes. What was his average speed?".format
    series = "{}: what is the next number in this sequence?".format
    doubles, triples = (
        ", ".join(str(base**n) for n in range(1, 11)) for base in (2, 3)
    )
    items = [
        speed("Tom", 5, "km", 20),
        series(doubles),
        f"{doubles} and then?",
        doubles,
    ]
    texts = [
        speed("Bob", 7, "miles", 45),
        series(triples),
        f"{triples} and then?",
        doubles,
        f"{triples}, {triples} and so on",
        speed("Bob", 7, "laps", 45),
    ]
    docs = documents(
        spark, [(i, f"so it goes: {text} we ask") for i, text in enumerate(texts)]
    )
    expected = [(0, 0, 12, True), (1, 1, 18, True), (2, 2, 12, True), (3, 3, 10, False)]
    assert_rows(find_leaks(docs, _benchmark_df(spark, enumerate(items))), expected)


def test_finds_leaks_in_sample_documents(spark, medium_dir):
    def extract_ngrams(text):
        words = [word.strip(".,") for word in text.lower().split()]
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    benchmark = spark.read.parquet(f"{medium_dir}/benchmark.parquet")
    item_ngrams = {
        item_id: extract_ngrams(text) for item_id, text in benchmark.collect()
    }
    expected = []
    for row in spark.read.parquet(f"{medium_dir}/documents.parquet").collect():
        doc_ngrams = extract_ngrams(row.text)
        matches = [
            item_id
            for item_id in sorted(item_ngrams)
            if doc_ngrams & item_ngrams[item_id]
        ]
        expected.append((row.doc_id, bool(matches), matches))
    assert any(row[1] for row in expected)
    marked = benchmark_leaks(spark, medium_dir)
    assert_rows(marked.select("doc_id", "contaminated", "item_ids"), expected)


def test_only_contaminated_rows_are_dropped(spark):
    docs = documents(
        spark, [(1, ITEMS[0][1]), (2, "clean"), (2, "clean"), (None, None)]
    )
    clean_df = drop_contaminated(docs, _benchmark_df(spark, [(None, ITEMS[0][1])]))
    assert_rows(clean_df.select("doc_id"), [(2,), (2,), (None,)])
    assert_columns_preserved(clean_df, docs)


def test_empty_tables(spark):
    assert (
        mark_contaminated(documents(spark, []), _benchmark_df(spark, ITEMS)).collect()
        == []
    )
    marked = mark_contaminated(documents(spark, ITEMS[:1]), _benchmark_df(spark, []))
    assert_rows(marked, [(1, False, [], 0, False)])
