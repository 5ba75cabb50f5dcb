"""Tests for repeated span removal against a brute-force search over all sentence spans."""

import random

from termsieve.llm.repeated_spans import (
    SpanRule,
    cut_repeated_spans,
    remove_repeated_spans,
)
from tests.compare import assert_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    prose,
    sentence,
    words,
)


def test_removes_all_sentences_in_previously_seen_spans(spark):
    rng = random.Random(5)
    rule = SpanRule(sentences=3, words=8, passage_words=300)
    pool = [sentence(rng, length) for length in (1, 1, 2, 2, 3, 3, 4, 5, 6, 7, 9, 15)]
    texts = [rng.choices(pool, k=rng.randint(1, 14)) for _ in range(80)]
    seen, expected = set(), []
    for doc_id, sentences in enumerate(texts):
        removed = set(range(len(sentences))) if sentences in texts[:doc_id] else set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = " ".join(sentences[start:end])
                n_words = len(span.split())
                if span in seen and end - start >= 3 and n_words >= 8:
                    removed.update(range(start, end))
                seen.add(span)
        cleaned = " ".join(text for i, text in enumerate(sentences) if i not in removed)
        expected.append(
            (
                doc_id,
                cleaned,
                len(removed),
                sum(len(sentences[i].split()) for i in removed),
            )
        )
    docs = documents(spark, enumerate(map(" ".join, texts)))
    assert_rows(cut_repeated_spans(docs, rule), expected)


def test_removes_repeated_passages_and_preserves_other_text_and_columns(
    spark, as_if_large
):
    rng = random.Random(6)
    passage = prose(rng, 6)
    long_text = prose(rng, 4000)
    notice = "Read on. It is free. Sign up."
    cases = [
        (f" First here.\n{passage}\n", f" First here.\n{passage}\n"),
        (f"  Über.\n\n{passage} Danach 字. ", "  Über.\n\nDanach 字. "),
        (f"Before. {passage.replace(' ', '  ')}\nAfter", "Before.\nAfter"),
        (f'{passage}\n"Between!" {passage}', '"Between!"'),
        (passage, ""),
        (f"{long_text} {passage}", long_text),
        (f"{notice} One.", f"{notice} One."),
        (f"{notice} Two.", "Two."),
        *((text, text) for text in EDGE_CASE_TEXTS),
        *((text, "" if text and text.strip() else text) for text in EDGE_CASE_TEXTS),
    ]
    rows = [(doc_id, *case) for doc_id, case in enumerate(cases, start=-3)]
    rows += [*rows[:2], (None, passage, passage)]
    docs = documents(spark, [row[:2] for row in rows])
    result = remove_repeated_spans(docs)
    assert_rows(
        result.select("doc_id", "text"),
        [(doc_id, cleaned) for doc_id, _, cleaned in rows],
    )
    assert_columns_preserved(result, docs)


def test_removes_short_repeated_spans_and_short_duplicate_texts(spark):
    short = sentence(random.Random(19), 20)
    texts = [
        short,
        short,
        "Go. Buy it. Now! First.",
        "Second. Go. Buy it. Now!",
        "Go. Buy it. No.",
    ]
    expected = [
        (short, 0, 0),
        ("", 1, 20),
        (texts[2], 0, 0),
        ("Second.", 3, 4),
        (texts[4], 0, 0),
    ]
    result = cut_repeated_spans(documents(spark, enumerate(texts)))
    assert_rows(result, [(doc_id, *row) for doc_id, row in enumerate(expected)])


def test_detects_repeated_passages_at_any_offset(spark):
    rng = random.Random(16)
    passages = [" ".join(words(rng, 50)) for _ in range(100)]
    padding = [[" ".join(words(rng, 1 + i % 30)) for _ in range(2)] for i in range(200)]
    texts = [f" {passage} ".join(pad) for passage, pad in zip(passages * 2, padding)]
    for row in cut_repeated_spans(documents(spark, enumerate(texts))).collect():
        assert (
            35 <= row.removed_words <= 50
            if row.doc_id >= 100
            else row.text == texts[row.doc_id]
        )
        assert row.text.startswith(padding[row.doc_id][0]) and row.text.endswith(
            padding[row.doc_id][1]
        )


def test_handles_empty_table_and_blank_text(spark):
    assert cut_repeated_spans(documents(spark, [])).collect() == []
    assert_rows(cut_repeated_spans(documents(spark, [(1, " ")])), [(1, " ", 0, 0)])
