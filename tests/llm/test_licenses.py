"""Test license scanning: injected notices, the LSH collision guarantee, and the query plan."""

import random
import re

import pytest

from termsieve.llm import licenses
from termsieve.llm.license_templates import TEMPLATES
from termsieve.llm.queries import license_notices
from tests.compare import assert_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, words


def test_every_template_is_best_match_at_every_offset(spark):
    rng, rows, expected = random.Random(11), [], []
    for name, notices in TEMPLATES.items():
        for notice, offset in (
            (notice, offset) for notice in notices for offset in range(5)
        ):
            text = " ".join(
                [*words(rng, offset), notice.upper(), *words(rng, offset % 3)]
            )
            word_count = len(re.findall(r"\w+", notice))
            expected.append((len(rows), name, 1.0, offset, offset + word_count))
            rows.append((len(rows), text))
    rows += [
        rows[0],
        (None, "All rights reserved"),
        *enumerate(EDGE_CASE_TEXTS, start=1000),
    ]
    rows.append((-1, " ".join([*words(rng, 30_000), "all RIGHTS\nreserved"])))
    expected.append((-1, "LicenseRef-All-Rights-Reserved", 1.0, 30_000, 30_003))
    assert_rows(licenses.scan_licenses(documents(spark, rows)), expected)


def test_full_texts_distinguish_license_variants(spark):
    bsd2, bsd3, mit = (
        TEMPLATES[name][-1] for name in ("BSD-2-Clause", "BSD-3-Clause", "MIT")
    )
    # The copyright holder and the modified terms are fictional.
    texts = [
        bsd3.replace("the copyright holder", "Example Widgets Ltd"),
        mit.replace("sublicense, and/or sell", "but never sell"),
        f"{mit.partition('including')[0]} on Sundays only.",
        f"{mit} All rights reserved. {bsd3} {bsd2}",
    ]
    result = licenses.scan_licenses(documents(spark, enumerate(texts)))
    combined_licenses = [
        "MIT",
        "LicenseRef-All-Rights-Reserved",
        "BSD-3-Clause",
        "BSD-2-Clause",
    ]
    expected = [
        (0, "BSD-3-Clause", False),
        (1, "MIT", False),
        (2, "LicenseRef-MIT-Style", True),
    ]
    expected += [(3, name, True) for name in combined_licenses]
    assert_rows(result.selectExpr("doc_id", "license", "containment = 1"), expected)


def test_corrupted_notices_match_by_exact_containment(spark, as_if_large, monkeypatch):
    """The notice is synthetic and deliberately corrupted."""
    monkeypatch.setattr(licenses, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(12)
    notice, rows, expected = words(rng, 42), [], []
    for doc_id in range(120):
        corrupt_positions = rng.sample(range(42), doc_id % 6)
        corrupted = [
            "x" if i in corrupt_positions else word for i, word in enumerate(notice)
        ]
        rows.append((doc_id, " ".join(words(rng, doc_id) + corrupted + words(rng, 9))))
        if (
            containment := sum("x" not in corrupted[i : i + 3] for i in range(40)) / 40
        ) >= 0.8:
            expected.append((doc_id, "own", containment))
    rows.append((200, " ".join(notice[:22] + words(rng, 300) + notice[20:])))
    result = licenses.scan_licenses(documents(spark, rows), {"own": [" ".join(notice)]})
    assert_rows(result.select("doc_id", "license", "containment"), expected)


@pytest.mark.parametrize("n", range(1, 40))
def test_lsh_params_bound_false_negative_rate(n):
    rng = random.Random(n)
    similarity = licenses.min_window_similarity(n, 0.8)
    rows, bands = licenses.choose_lsh_params(similarity, 1e-3)
    assert (1 - similarity**rows) ** bands <= 1e-3
    template_windows = [set(range(n)[i : i + 8]) for i in range(max(n - 7, 1))]
    for offset in list(range(8, 12)) * 10:
        intact = rng.sample(range(n), n - n // 5)
        text = [i if i in intact else i + 0.5 for i in range(-offset, n + 12)]
        windows = [set(text[i : i + 8]) for i in range(0, len(text) - 8, 4)]
        assert (
            max(len(w & t) / len(w | t) for w in windows for t in template_windows)
            >= similarity
        )


def test_scans_sample_documents_without_python_udfs(spark, medium_dir, monkeypatch):
    captured, materialize = [], licenses.materialize
    monkeypatch.setattr(
        licenses, "materialize", lambda df: captured.append(df) or materialize(df)
    )
    result = license_notices(spark, medium_dir)
    for df in [*captured, result]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not re.search(
            "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", plan
        )

    def normalize(text):
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").collect()
    notices = [
        (name, normalize(notice)) for name in TEMPLATES for notice in TEMPLATES[name]
    ]
    texts = [(row.doc_id, normalize(row.text)) for row in docs]
    expected = {
        (doc_id, name)
        for doc_id, text in texts
        for name, notice in notices
        if notice in text
    }
    assert len({name for _, name in expected}) > 2
    assert_rows(result.select("doc_id", "license"), expected)


def test_empty_input_returns_no_licenses_and_short_template_raises(spark):
    assert licenses.scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least 3 words"):
        licenses.scan_licenses(documents(spark, []), {"MIT": ["MIT License"]})
