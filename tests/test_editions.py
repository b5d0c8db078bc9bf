"""Tests for the corpus and word count tables with late, duplicate and retried edition batches."""

import pytest

from farelex.jobs.editions import CorpusTable, WordCountsTable
from farelex.sources.folders import Folder
from farelex.sources.store import TableStore
from farelex.text.lexicon import Lemmatizer
from tests.builders import (
    make_timestamp,
    make_english_lists,
    make_df,
    rows,
    count_rows_on_disk,
    text_lines,
)

ORIGINAL_TEXTS = ["kings love", "men", "good"], ["king", None], ["brave"]
OLDER_REVISIONS = [
    (9, 1, make_timestamp(1), "ill ill"),
    (2, 4, make_timestamp(5), "quickly"),
]
NEWER_REVISIONS = [
    (1, 1, make_timestamp(2), "Loved\r\nleaves"),
    (3, 4, make_timestamp(5), "king"),
    (4, 3, make_timestamp(0), None),
] * 2

EXPECTED_LINES = [
    (1, 1, "Loved", 1),
    (1, 2, "leaves", 1),
    (2, 1, "king", None),
    (2, 2, None, None),
    (4, 1, "king", 3),
]
EXPECTED_COUNTS = [("king", 2, 2), ("leaf", 1, 1), ("love", 1, 1)]


@pytest.fixture(scope="module")
def lemmatizer(spark):
    return Lemmatizer.of(make_english_lists(spark))


@pytest.fixture(params=["corpus", "word counts"])
def job(request, spark, store, lemmatizer):
    """Return a factory that opens the table as a new run would, and the expected final rows."""

    def open_table():
        reopened_store = TableStore(spark, store.folder.path)
        is_corpus = request.param == "corpus"
        table = (
            CorpusTable(reopened_store)
            if is_corpus
            else WordCountsTable(reopened_store, lemmatizer)
        )
        table.start(text_lines(spark, *ORIGINAL_TEXTS))
        return table

    return open_table, EXPECTED_LINES if request.param == "corpus" else EXPECTED_COUNTS


@pytest.mark.parametrize(
    "batches",
    [
        (OLDER_REVISIONS, NEWER_REVISIONS),
        (NEWER_REVISIONS, OLDER_REVISIONS, NEWER_REVISIONS),
        (OLDER_REVISIONS + NEWER_REVISIONS, []),
    ],
)
def test_merge_is_idempotent_and_order_independent(spark, job, batches):
    open_table, expected = job
    for batch in batches:
        open_table().merge(make_df(spark, "text_uploads", batch))
    assert sorted(rows(open_table().read())) == expected


def test_merge_can_be_retried_after_failure_before_commit(spark, job, monkeypatch):
    open_table, expected = job
    uploads = make_df(spark, "text_uploads", NEWER_REVISIONS)
    rows_before = sorted(rows(open_table().read()))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Folder, "create_text")
        open_table().merge(uploads)
    assert sorted(rows(open_table().read())) == rows_before
    open_table().merge(uploads)
    assert sorted(rows(open_table().read())) == expected


@pytest.mark.parametrize("size", [1_000, 10_000])
def test_rows_written_by_merge_are_independent_of_corpus_size(
    spark, store, lemmatizer, size
):
    original_lines = text_lines(spark, *([f"king w{n}", "men"] for n in range(size)))
    uploads = make_df(
        spark,
        "text_uploads",
        [(1, 0, make_timestamp(0), "new king"), (2, 5, make_timestamp(0), "men")],
    )
    for table, change_count in [
        (CorpusTable(store), 2),
        (WordCountsTable(store, lemmatizer), 3 + 2),
    ]:
        table.start(original_lines)
        count_before = count_rows_on_disk(store.folder.path)
        table.merge(uploads)
        edition_count = tombstone_count = 2
        assert (
            count_rows_on_disk(store.folder.path) - count_before
            == change_count + edition_count + tombstone_count
        )
