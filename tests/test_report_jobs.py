"""From review files to the report file: in one run, in stages, and from the command line."""

import gzip
import json
import logging
import os
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from termsieve import cli
from termsieve.catalog import get_path_jobs, discover_dataframe_jobs
from termsieve.plans import report_jobs_sql as sql
from termsieve.plans import staged_run
from termsieve.plans.maintenance import upsert_new_file_counts
from termsieve.plans.manifest import multi_input_run_manifest
from termsieve.plans.manifest_sql import FILE_MANIFEST
from termsieve.plans.report_jobs import (
    chi_square_report,
    corpus_totals_file,
    count_corpus,
    report_from_counts,
)
from termsieve.sources import review_files
from termsieve.sources.files import read_text_file
from termsieve.streaming.counts import start_report_refresh
from tests.brute_force import Corpus, classify
from tests.compare import assert_matches_sql, assert_rows, run_concurrently
from tests.corpora import read_rows

# Made-up reviews; the last three lines are damaged or unlabelled on purpose.
REVIEWS = """\
{"category":"Music","reviewText":"Great sound, GREAT melody!"}
{"category":"Music","reviewText":"The melody and mp3 sound"}
{"category":"Book","reviewText":"A great plot; the book's plot","extra":5}
{"category":"Book","reviewText":"plot-twist"}
{"category":"Toy","reviewText":"sound & plastic"}
{"category":"Toy"}
{"category":"","reviewText":"dropped"}
{"reviewText":"dropped"}
{broken
"""

REPORT = """\
Book plot:6.0000 twist:2.4000 great:0.3750
Music melody:6.0000 sound:3.0000 mp:2.4000 great:0.3750
Toy plastic:2.4000 sound:0.0000
great melody mp plastic plot sound twist
"""

SHORT_REPORT = """\
Book plot:6.0000 twist:2.4000
Music melody:6.0000 sound:3.0000
Toy plastic:2.4000 sound:0.0000
melody plastic plot sound twist
"""


@pytest.fixture
def paths(tmp_path):
    """The paths of the reviews, the stopwords and the report."""
    (tmp_path / "reviews.jsonl").write_text(REVIEWS)
    (tmp_path / "words.txt").write_text("The\n and\t\n\nthe\nbook\n")
    return [
        f"{tmp_path}/{name}" for name in ("reviews.jsonl", "words.txt", "report.txt")
    ]


def _write_table_as_text(data_dir, table, folder):
    lines = (row["line"] + "\n" for row in read_rows(data_dir, table))
    (folder / table).write_text("".join(lines))
    return str(folder / table)


def test_a_report_is_written_and_a_rerun_replaces_it(spark, paths):
    assert_rows(
        chi_square_report(spark, *paths), list(enumerate(REPORT.splitlines(), start=1))
    )
    assert Path(paths[2]).read_text() == REPORT
    chi_square_report(spark, *paths, k=2)
    assert Path(paths[2]).read_text() == SHORT_REPORT


@pytest.mark.parametrize(
    "name", ["reviews.jsonl", "more.jsonl", "words.txt", "_out", "out[1]"]
)
def test_an_unsafe_report_path_is_refused(spark, paths, tmp_path, name):
    with pytest.raises(ValueError):
        chi_square_report(spark, f"{tmp_path}/*.jsonl", paths[1], f"{tmp_path}/{name}")
    assert Path(paths[0]).read_text() == REVIEWS


def test_division_into_files_and_compression_do_not_matter(spark, paths, tmp_path):
    for number, line in enumerate(reversed(REVIEWS.splitlines())):
        (tmp_path / f"piece-{number}.gz").write_bytes(gzip.compress(line.encode()))
    chi_square_report(spark, f"{tmp_path}/piece-*.gz", *paths[1:])
    assert Path(paths[2]).read_text() == REPORT


def _create_folder_tree(root, folders):
    for number, line in enumerate(REVIEWS.splitlines()):
        folder = root / folders[number % len(folders)]
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"{number}.jsonl").write_text(line)
    return str(root)


def test_every_job_reads_subfolders(spark, paths, tmp_path, monkeypatch):
    monkeypatch.setattr(review_files, "FILES_PER_DELIVERY", 5)
    inputs = (
        _create_folder_tree(
            tmp_path / "in", ["", "2021", "2022/05", "day=1", "day=2/hour=3"]
        ),
        paths[1],
    )
    corpus = Corpus(
        [classify(line)[1:] for line in REVIEWS.splitlines()], {"the", "and", "book"}
    )

    def watch_report(*arguments):
        start_report_refresh(*arguments, f"{tmp_path}/state").awaitTermination()

    def check(job):
        result = job(spark, *inputs, f"{tmp_path}/{job.__name__}")
        if job in (count_corpus, upsert_new_file_counts):
            assert_rows(result.drop("added"), corpus.count_table())
        else:
            assert (tmp_path / job.__name__).read_text() == REPORT

    reports = [chi_square_report, staged_run.staged_report_run, watch_report]
    run_concurrently(check, [*reports, count_corpus, upsert_new_file_counts])


def test_several_inputs_with_folders_of_any_name(spark, paths, tmp_path):
    _create_folder_tree(
        tmp_path, ["a", "a/_old [1]", "b/.more/_still", "c,d/_at=10:00"]
    )
    _create_folder_tree(tmp_path, ["a/_temporary/0/_task"])
    inputs = f"{tmp_path}/{{a,b}},{tmp_path}/c?d"
    assert review_files.scan_lines(spark, inputs).count() == 9
    assert review_files.scan_lines(spark, f"{tmp_path}/c,d").count() == 2
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        chi_square_report(spark, f"{inputs},{tmp_path}/missing", *paths[1:])
    with pytest.raises(ValueError, match="become part of"):
        chi_square_report(spark, inputs, paths[1], f"{tmp_path}/c,d/report")


def test_a_run_without_stopwords_says_so(spark, paths, caplog):
    chi_square_report(spark, paths[0], None, paths[2])
    assert "no stopwords are removed" in caplog.text


def test_the_manifest_accounts_for_every_file(spark, odd_dir, tmp_path):
    for row in read_rows(odd_dir, "review_lines"):
        file = (
            tmp_path
            / ("x" if row["source_file"] > "in/3" else "y")
            / row["source_file"]
        )
        file.parent.mkdir(parents=True, exist_ok=True)
        with file.open("a") as lines:
            print(row["line"], file=lines)
    inputs = f"{tmp_path}/y,{tmp_path}/x", _write_table_as_text(
        odd_dir, "stopword_lines", tmp_path
    )
    files = multi_input_run_manifest(spark, *inputs, f"{tmp_path}/report")
    name = "url_decode(substring_index(source_file, '/', -2)) AS source_file"
    assert_matches_sql(
        files.selectExpr(name, *files.columns[1:]), FILE_MANIFEST, odd_dir
    )
    assert_matches_sql(
        read_text_file(spark, f"{tmp_path}/report"), sql.CHI_SQUARE_REPORT, odd_dir
    )


def test_a_label_cannot_forge_the_size_of_another(spark, tmp_path):
    """The first label is made up to look like two lines of the totals file."""
    documents = [
        ("A\t7\nc\tToy", "odd one"),
        ("Toy", "ball"),
        ("Toy", "ball"),
        ("Book", "plot"),
    ]
    lines = [
        json.dumps({"category": name, "reviewText": text}) for name, text in documents
    ]
    (tmp_path / "in").write_text("\n".join(lines))
    report = staged_run.staged_report_run(
        spark, f"{tmp_path}/in", None, f"{tmp_path}/out"
    )
    assert {(row.n, row.n_categories) for row in report.collect()} == {(4, 3)}
    assert (tmp_path / "out").read_text() == Corpus(documents).report()


@pytest.mark.parametrize(
    "documents, report",
    [
        ([], "\n"),
        ([("X", "one category"), ("X", "only")], "\n"),
        (
            [("X", "common alpha"), ("Y", "common beta"), ("Z", "common")],
            "X alpha:3.0000\nY beta:3.0000\nalpha beta\n",
        ),
    ],
)
def test_undefined_scores_are_left_out(spark, tmp_path, documents, report):
    lines = [
        json.dumps({"category": name, "reviewText": text}) for name, text in documents
    ]
    (tmp_path / "in").write_text("\n".join(lines))
    chi_square_report(spark, f"{tmp_path}/in", None, f"{tmp_path}/out")
    assert (tmp_path / "out").read_text() == report


@pytest.mark.parametrize("data_dir", ["medium", "odd"], indirect=True)
def test_jobs_on_review_files(spark, data_dir, tmp_path):
    inputs = [
        _write_table_as_text(data_dir, table, tmp_path)
        for table in ("review_lines", "stopword_lines")
    ]
    counts = count_corpus(spark, *inputs, f"{tmp_path}/counts")
    assert_matches_sql(counts, sql.COUNT_CORPUS, data_dir)
    staged = staged_run.staged_report_run(
        spark, *inputs, f"{tmp_path}/a", work_root=str(tmp_path)
    )
    assert_matches_sql(staged, sql.STAGED_REPORT_RUN, data_dir)
    report = chi_square_report(spark, *inputs, f"{tmp_path}/b")
    assert_matches_sql(report, sql.CHI_SQUARE_REPORT, data_dir)

    documents = [
        classify(row["line"])[1:] for row in read_rows(data_dir, "review_lines")
    ]
    stopwords = {
        row["line"].strip().lower() for row in read_rows(data_dir, "stopword_lines")
    }
    assert (tmp_path / "b").read_text() == Corpus(documents, stopwords).report()


@pytest.mark.parametrize("data_dir", ["medium", "odd"], indirect=True)
def test_jobs_on_count_files(spark, data_dir, tmp_path):
    counts = _write_table_as_text(data_dir, "count_lines", tmp_path)
    totals = f"{tmp_path}/totals"
    assert_matches_sql(
        corpus_totals_file(spark, counts, totals), sql.CORPUS_TOTALS_FILE, data_dir
    )
    report = report_from_counts(spark, counts, totals, f"{tmp_path}/report")
    assert_matches_sql(report, sql.REPORT_FROM_COUNTS, data_dir)


def test_a_stopped_run_resumes_without_the_reviews(spark, paths, tmp_path, monkeypatch):
    """The work folder follows from the arguments alone, so any later process finds it."""
    run = {"run_id": "night"}
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(staged_run, "write_totals", lambda *_: 1 / 0)
        staged_run.staged_report_run(spark, *paths, **run)
    assert not os.path.exists(paths[2])

    # What a killed second stage would have left behind.
    leftover = (
        Path(staged_run.work_folder(f"{paths[2]}.work", "night", *paths[:2]))
        / "_draft-0"
    )
    leftover.mkdir()
    (leftover / "part-0").write_text("n\t999\n")
    os.remove(paths[0])
    lines = staged_run.staged_report_run(spark, *paths, **run)
    assert {(row.n, row.n_categories) for row in lines.collect()} == {(6, 3)}
    assert Path(paths[2]).read_text() == REPORT


def test_runs_keep_to_their_own_folders(spark, paths, tmp_path):
    run = {"work_root": f"{tmp_path}/work", "run_id": "night"}
    staged_run.staged_report_run(spark, paths[0], None, paths[2], **run)
    assert "the:" in Path(paths[2]).read_text()
    staged_run.staged_report_run(spark, *paths, **run)
    assert Path(paths[2]).read_text() == REPORT
    assert len(os.listdir(run["work_root"])) == 2


@pytest.mark.usefixtures("spark")
def test_count_merge_and_score_from_the_command_line(paths, tmp_path, caplog, capsys):
    def run(command):
        cli.main([word.replace("~", str(tmp_path)) for word in command.split()])

    for name, lines in (
        ("a", REVIEWS.splitlines()[:3]),
        ("b", REVIEWS.splitlines()[3:]),
    ):
        (tmp_path / name).write_text("\n".join(lines))
        run(f"count ~/{name} ~/shards/{name} --stopword-path ~/words.txt")
    capsys.readouterr()
    run("validate ~/shards")
    assert capsys.readouterr().out.count("true") == 2
    run("merge ~/shards/a ~/shards/b ~/merged")
    with caplog.at_level(logging.INFO):
        run("totals ~/merged ~/totals")
    run("score ~/merged ~/totals ~/report.txt --k 2")
    assert "6 documents in 3 categories" in caplog.text
    assert (
        tmp_path / "totals"
    ).read_text() == "n\t6\nc\tBook\t2\nc\tMusic\t2\nc\tToy\t2\n"
    assert Path(paths[2]).read_text() == SHORT_REPORT


def test_a_table_job_takes_its_parameters_as_options(spark, odd_dir, tmp_path):
    saved = f"{tmp_path}/sweep"
    cli.main(
        [
            "run",
            "dictionary_size_sweep",
            odd_dir,
            "--lengths",
            "1",
            "3",
            "--save",
            saved,
        ]
    )
    assert {row.k for row in spark.read.parquet(saved).collect()} == {1, 3}


def test_every_command_explains_itself(capsys):
    parser = cli.build_parser()
    commands = [
        [],
        ["run"],
        *([name] for name in get_path_jobs()),
        *(["run", n] for n in discover_dataframe_jobs()),
    ]
    for command in commands:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*command, "--help"])
        assert "usage: termsieve" in capsys.readouterr().out
