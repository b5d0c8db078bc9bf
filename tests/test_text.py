"""Tests for text transformations and jobs against hand-computed results."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from farelex.jobs import text_tables, word_reports
from farelex.plans import words
from farelex.text import coverage, families, frequency
from farelex.text.lexicon import Lemmatizer, build_lemma_forms
from tests.awkward_data import write_folder
from tests.builders import (
    EDGE_TEXT,
    collect_multiset,
    make_english_lists,
    make_df,
    rows,
    count_rows_scanned,
    text_lines,
)

EDGE_CASE_WORDS = [
    ("king", "noun", 2),
    ("love", "noun", 2),
    ("love", "verb", 2),
    ("(well-met)", "noun", 1),
    ("brave", "noun", 1),
    ("do", "verb", 1),
    ("dont", "noun", 1),
    ("gonow", "noun", 1),
    ("good", "noun", 1),
    ("ill", "adjective", 1),
    ("king\tmen", "noun", 1),
    ("leaf", "noun", 1),
    ("man", "noun", 1),
    ("quickly", "adverb", 1),
]


@pytest.fixture(scope="module")
def lists(spark):
    return make_english_lists(spark)


@pytest.fixture(scope="module")
def lemmatizer(lists):
    return Lemmatizer.of(lists)


def test_word_jobs_rank_words_from_text_file(spark, lists, tmp_path):
    path = tmp_path / "play.txt"
    path.write_text("\r\n".join(EDGE_TEXT), encoding="utf-8-sig")
    top_two = word_reports.top_words_in_files(spark, path, lists, 2)
    assert rows(top_two) == [("love", 4, 1), ("king", 2, 2)]
    tagged = word_reports.top_tagged_words_in_files(spark, path, lists, 100)
    assert rows(tagged) == [(*row, rank) for rank, row in enumerate(EDGE_CASE_WORDS, 1)]


@pytest.mark.parametrize("n", [2.5, "10", None, True, -1])
def test_word_jobs_reject_invalid_top_n(spark, lists, n):
    for job in (
        word_reports.top_words_in_files,
        word_reports.top_tagged_words_in_files,
    ):
        with pytest.raises(ValueError, match="whole number"):
            job(spark, "never/opened", lists, n)


def test_irregular_form_overrides_rules_even_if_lemma_is_unknown(spark, lists):
    irregular = make_df(spark, "irregular_forms", [("leaves", "n", "nowhere")])
    forms = build_lemma_forms(replace(lists, irregular_forms=irregular))
    assert rows(forms.filter("form = 'leaves'")) == [("leaves", "v", "leave", "v", 1)]


def test_published_forms_produce_same_lemmas_as_word_lists(spark, lists, store):
    loaded_lemmatizer = Lemmatizer(
        text_tables.publish_lemma_forms(lists, store), lists.stop_words
    )
    counts = frequency.compute_tagged_frequencies(
        text_lines(spark, EDGE_TEXT), loaded_lemmatizer
    )
    assert collect_multiset(counts) == Counter(EDGE_CASE_WORDS)


def test_stop_word_with_apostrophe_is_flagged_as_missed(spark, lemmatizer):
    unknown_words = coverage.find_unknown_words(
        text_lines(spark, [None, "zork"], ["Don't zork"]), lemmatizer
    )
    assert sorted(rows(unknown_words)) == [
        ("dont", 1, 1, 2, 1, True),
        ("zork", 2, 2, 1, 2, False),
    ]


def test_default_stop_words_include_common_function_words(spark, tmp_path):
    function_words = """i me my we our you your he him his she her it they them this that is are was were be
        have has had do a an the and but if or as of at by for with to from in on no not""".split()
    documents = [
        (1, " ".join(function_words).upper()),
        (2, None),
        (3, "Kings,\nkings don't"),
    ]
    flagged = words.english_stop_words(
        spark, write_folder(tmp_path, {"documents": documents})
    )
    expected = [(word, 1, True) for word in function_words] + [
        ("kings", 2, False),
        ("dont", 1, False),
    ]
    assert collect_multiset(flagged) == Counter(expected)


def test_only_corpus_tokens_connect_word_families(spark, lemmatizer):
    def get_family_names(line):
        return set(
            rows(
                families.assign_word_families(text_lines(spark, [line]), lemmatizer),
                "family",
            )
        )

    assert get_family_names("leaf leaving") == {("leaf",), ("leaving",)}
    assert get_family_names("leaf leaves leaving") == {("leaf",)}


def test_index_lookup_returns_postings_for_word(spark, lemmatizer, store):
    text_tables.publish_word_index(
        text_lines(spark, EDGE_TEXT, ["", "loved"]), lemmatizer, store
    )
    postings = text_tables.look_up_word(store, "love")
    assert sorted(rows(postings)) == [("love", 1, 4, [1, 2]), ("love", 2, 1, [2])]
    assert rows(text_tables.look_up_word(store, "absent")) == []


def test_large_index_lookup_uses_data_skipping(spark, lemmatizer, store, monkeypatch):
    line_expr = "concat('w', id % 9973) AS line"
    lines = spark.range(600_000).selectExpr(
        "id div 50 AS work_id", "id % 50 AS line_no", line_expr
    )
    text_tables.publish_word_index(lines, lemmatizer, store)
    monkeypatch.setattr(text_tables, "join_pages", lambda pages: pages)
    assert (
        0 < count_rows_scanned(text_tables.look_up_word(store, "w5000")) < 600_000 / 10
    )
