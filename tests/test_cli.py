"""End-to-end CLI tests, from argument parsing to printed or saved results."""

import re

import pytest

from farelex.cli import main
from farelex.jobs.editions import CORPUS, WORD_COUNTS
from farelex.plans import text_tables, vendor_reports
from farelex.sources.store import Table, TableStore
from tests.awkward_data import write_folder, write_table
from tests.builders import EDGE_TRIPS
from tests.comparison import assert_matches_sql


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_cli


@pytest.fixture
def trip_file(tmp_path):
    path = tmp_path / "inbox" / "trips.parquet"
    write_table(path, "taxi_trips", EDGE_TRIPS)
    return path


def test_reports_are_printed_or_saved(spark, run, trip_file, tmp_path):
    output = run("quick-look", f"may={trip_file}", "--rate", "0.05")
    assert (
        output.count("(base)") == output.count("(surcharged)") == 5 and "|may" in output
    )
    assert run("year-reports", *[trip_file] * 12, "--store", tmp_path / "out") == ""
    assert (
        TableStore(spark, tmp_path / "out")
        .read(Table("base_earnings_per_month"))
        .count()
        == 36
    )


def test_validate_counts_failed_checks(run, trip_file, tmp_path):
    output = run("validate", tmp_path / "out", f"1={trip_file}", f"2={trip_file}")
    assert re.search(r"no_vendor\| +4\|", output)


def test_look_up_finds_lemma_in_saved_index(run, awkward_dir, tmp_path):
    assert "holds no table" in run("look-up", tmp_path, "42", status=1)
    run("index", tmp_path, awkward_dir)
    assert re.search(r"42\| +1\| +\d+\| *\[", run("look-up", tmp_path, "42"))


def test_top_words_reads_text_file(run, awkward_dir, tmp_path):
    path = tmp_path / "text.txt"
    path.write_text("Ba zork, zork! ba quux")
    output = run("top-words", path, "--word-lists", awkward_dir, "-n", 1, "--tagged")
    assert "|zork|noun    |2    |1   |" in output and "quux" not in output


def test_default_stop_list_applies_unless_overridden(run, tmp_path):
    write_folder(tmp_path, {"lexicon": [], "irregular_forms": [], "suffix_rules": []})
    (tmp_path / "text.txt").write_text("The zork")
    (tmp_path / "own.txt").write_text("zork")
    args = "top-words", tmp_path / "text.txt", "--word-lists", tmp_path
    assert re.findall("the|zork", run(*args)) == ["zork"]
    assert re.findall("the|zork", run(*args, "--stop-list", tmp_path / "own.txt")) == [
        "the"
    ]


def test_number_lines_reads_directory(run, tmp_path):
    (tmp_path / "text.txt").write_text("first\rsecond")
    assert re.search(r"text.txt\|2 +\|second", run("number-lines", tmp_path))


@pytest.mark.parametrize("stop_lists", [["english"], []])
def test_top_words_uses_imported_wordnet_lists(run, tmp_path, stop_lists):
    # Synthetic data in the WordNet database file format.
    files = {
        "index.noun": "  1 licence\ngoose n 2 2 @ ~ 2 1 00000011 00000012  \nbox n 1 0 1 0 7\n",
        "index.verb": "fly v 1 1 @ 1 0 00000022  \n",
        "index.adj": "good a 2 1 & 2 2 00000021 00000022  \nbrave a 2 0 2 0 00000022 00000021  \n",
        "index.adv": "well r 1 0 1 0 00000031  \n",
        "data.adj": "  1 licence\n00000021 00 a 01 good 0 000 | x\n00000022 00 s 01 brave 0\n",
        "noun.exc": "geese goose\n",
        "verb.exc": "flew flee fly\n",
        "adj.exc": "",
        "adv.exc": "",
        "english": "the\n\n",
        "text.txt": "The brave geese flew well; good goose flies boxes",
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    run(
        "import-wordnet",
        tmp_path,
        *(tmp_path / name for name in stop_lists),
        tmp_path / "lists",
    )
    output = run(
        "top-words",
        tmp_path / "text.txt",
        "--word-lists",
        tmp_path / "lists",
        "--tagged",
    )
    assert re.findall(r"(\w+) *\|(\w+) *\|(\d) ", output) == [
        ("fly", "verb", "2"),
        ("goose", "noun", "2"),
        ("box", "noun", "1"),
        ("brave", "noun", "1"),
        ("good", "adjective", "1"),
        ("well", "adverb", "1"),
    ]


def test_apply_files_is_idempotent(run, trip_file, tmp_path):
    args = "apply-files", tmp_path / "out", f"3:0={trip_file}", f"3:1={trip_file}"
    assert run(*args) == "Applied 3:1\n"
    assert run(*args).startswith("Applied nothing")


def test_merge_uploads_updates_corpus_and_word_counts(
    spark, run, awkward_dir, tmp_path
):
    run("merge-uploads", tmp_path, awkward_dir, f"{awkward_dir}/text_uploads.parquet")
    store = TableStore(spark, tmp_path)
    assert_matches_sql(
        store.read(CORPUS), text_tables.CURRENT_EDITIONS_SQL, awkward_dir
    )
    assert_matches_sql(
        store.read(WORD_COUNTS), text_tables.CURRENT_WORD_COUNTS_SQL, awkward_dir
    )


def test_stream_processes_available_input_files(run, trip_file, tmp_path):
    args = "stream", "daily-earnings", trip_file.parent, tmp_path / "out"
    assert "needs --year" in run(*args, status=1)
    assert "2022-03-01" in run(*args, "--year", 2022)


def test_queries_run_by_name(spark, run, small_dir, tmp_path):
    assert "cancellation_rate" in run("list-queries")
    run("query", "cancellation_rate", small_dir, "--store", tmp_path)
    saved = TableStore(spark, tmp_path).read(Table("cancellation_rate"))
    assert_matches_sql(saved, vendor_reports.CANCELLATION_RATE_SQL, small_dir)


def test_invalid_arguments_print_error_and_exit_nonzero(run, trip_file, tmp_path):
    assert "no query nonsense" in run("query", "nonsense", tmp_path, status=1)
    assert "absent.parquet" in run(
        "quick-look", f"may={tmp_path}/absent.parquet", status=1
    )
    assert "same tag" in run(
        "quick-look", f"may={trip_file}", f"may={trip_file}", status=1
    )
    with pytest.raises(SystemExit):
        run("top-words", tmp_path, "--word-lists", tmp_path, "-n", "2.5")
