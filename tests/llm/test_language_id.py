"""Test language identification on held-out documents and edge cases."""

import random
import zlib

import numpy as np
import pytest

from termsieve.llm.language_id import (
    FtrlParams,
    fit_language_model,
    fit_temperature,
    predict_languages,
)
from termsieve.llm.queries import document_languages
from tests.compare import assert_rows
from tests.llm.texts import documents, prose, table

# Alphabets of three synthetic languages.
ALPHABETS = {"aa": "aeioukltr", "bb": "aeiobdgmn", "cc": "αβγδεζηθ"}


def _labelled_df(spark, rows):
    return table(spark, rows, "text string, lang string")


def test_classifies_held_out_documents_without_label_leakage(
    spark, small_dir, tmp_path
):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    held_out = {
        r.doc_id: r.lang
        for r in docs.collect()
        if zlib.crc32(b"%d" % r.doc_id) % 4 == 2
    }
    leak_expr = f"if(doc_id IN {tuple(held_out)}, 'leak', lang) AS lang"
    docs.selectExpr("doc_id", "text", leak_expr).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = document_languages(spark, str(tmp_path)).collect()
    assert len(rows) == docs.count() and {r.doc_id for r in rows if r.held_out} == set(
        held_out
    )
    accuracy = np.mean(
        [row.lang_pred == held_out[row.doc_id] for row in rows if row.held_out]
    )
    assert accuracy > 0.95 and "leak" not in {row.lang_pred for row in rows}
    assert np.mean([row.score for row in rows if row.held_out]) == pytest.approx(
        accuracy, abs=0.1
    )


def test_handles_edge_cases_and_rare_language(spark):
    rng = random.Random(10)
    langs = ["aa"] * 600 + ["bb"] * 60 + ["cc"] * 12
    train_rows = [(prose(rng, 2, letters=ALPHABETS[lang]), lang) for lang in langs]
    train_rows += [train_rows[0]] * 50 + [
        (None, "dd"),
        ("12 + 3", "ee"),
        ("no label", None),
    ]
    model = fit_language_model(_labelled_df(spark, train_rows), max_examples=90)
    assert model.languages == list(ALPHABETS)
    sizes = (1, 12_000)
    cases = [
        (prose(rng, n, letters=ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for n in sizes
    ]
    cases += [(text, "und") for text in (None, "", " 12 ½ + 🎲\x00")]
    rows = [(i, *case) for i, case in enumerate(cases)] + [
        (0, *cases[0]),
        (None, "ΑΒΓ", "cc"),
    ]
    result = predict_languages(documents(spark, [row[:2] for row in rows]), model)
    result = result.selectExpr("doc_id", "lang_pred", "score > 0 AND score <= 1")
    assert_rows(result, [(doc_id, lang, lang != "und") for doc_id, _, lang in rows])


def test_l1_penalty_keeps_uninformative_weight_at_zero():
    ftrl = FtrlParams(l1=1.0)
    state = np.zeros((2, 3, 2))
    for label in [0, 1] * 100:
        ftrl.learn(state, np.array([label, 2]), np.ones(2), label)
    assert np.sign(ftrl.weights(*state)).tolist() == [[1, -1], [-1, 1], [0, 0]]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(size=(20_000, 4)) * 2
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)


def test_empty_tables(spark):
    model = fit_language_model(_labelled_df(spark, []))
    assert predict_languages(documents(spark, []), model).collect() == []
    assert_rows(
        predict_languages(documents(spark, [(1, "text")]), model), [(1, "und", 0.0)]
    )
