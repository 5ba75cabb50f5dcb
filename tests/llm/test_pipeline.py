"""End-to-end pipeline tests on a synthetic corpus that gives each stage something to remove."""

import random

import corpus_pipeline
from termsieve.llm.bpe import decode_documents
from termsieve.llm.queries import multilingual_ranks
from tests.compare import assert_rows
from tests.llm.texts import prose, sentence, table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _write_data_folder(spark, data_dir, texts, labels, benchmark_items):
    doc_rows = [
        (i, text, None, "made up", len(text or "")) for i, text in enumerate(texts)
    ]
    for name, rows, schema in [
        ("documents", doc_rows, SCHEMA),
        ("labels", labels, "doc_id long, quality int"),
        ("benchmark", enumerate(benchmark_items), "item_id long, text string"),
    ]:
        table(spark, rows, schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch):
    rng = random.Random(15)
    good, junk = (
        [prose(rng, 12).replace(" ", sep) for _ in range(40)] for sep in (" ", "!! | ")
    )
    passage = " ".join(good[1].split()[:54])
    item = sentence(rng, 20)
    unique = prose(rng, 12)
    dirty = [
        f"{unique}\n{passage}",
        good[0],
        f"{good[0]} More.",
        f"{prose(rng)} {item}",
        passage,
    ]
    texts = [*good, *junk, *dirty, None, ""]
    labels = [(i, int(i < 40)) for i in range(80)]
    data_dir = _write_data_folder(spark, tmp_path, texts, labels, [item])

    stage_outputs = []
    supersede = corpus_pipeline.supersede

    def record_stage_output(old, new):
        output_df = supersede(old, new)
        stage_outputs.append((output_df.dtypes, output_df.collect()))
        return output_df

    monkeypatch.setattr(corpus_pipeline, "supersede", record_stage_output)
    decoded = decode_documents(
        corpus_pipeline.run(spark, data_dir), multilingual_ranks(spark)
    )
    assert_rows(
        decoded, [(i, text.encode()) for i, text in [*enumerate(good), (80, unique)]]
    )
    assert [len(rows) for _, rows in stage_outputs] == [45, 43, 42, 41, 41]
    for dtypes, rows in stage_outputs[:-1]:
        assert dtypes == table(spark, [], SCHEMA).dtypes
        assert all(row.n_chars == len(row.text) for row in rows)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, _write_data_folder(spark, tmp_path, [], [], [])
        ).collect()
        == []
    )
