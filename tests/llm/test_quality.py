"""Tests for the quality rule cascade. All texts are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import concat_ws, lit, octet_length, raise_error, size, when

from farelex.llm import quality, queries
from farelex.llm.quality import Metric, Rule, RuleProfile
from tests.comparison import assert_matches_sql
from tests.llm import corpus

METRIC_COLUMNS = (
    quality.N_WORDS,
    quality.WORD_CHARS,
    quality.N_SYMBOLS,
    quality.N_DUP_LINES,
    quality.N_REPEAT_WORDS,
)


def compute_expected_metrics(text):
    words = corpus.split_words(text)
    lines = [line for line in (text or "").split("\n") if corpus.split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_python_reference_on_edge_case_and_random_texts(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "A",
        "é",
        "#",
        "a b",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        " ",
        "\U0001f600",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(300)]
    rows = corpus.make_edge_case_documents() + list(
        enumerate([*texts, "a a a", "a a a a", "x\n\nx\nx "])
    )
    evaluated = quality.evaluate_quality(
        corpus.make_documents(spark, rows), report=METRIC_COLUMNS
    ).collect()
    assert len(evaluated) == len(rows)
    for row in evaluated:
        assert tuple(
            row[metric.name] for metric in METRIC_COLUMNS
        ) == compute_expected_metrics(row.text), row.text


def test_repetition_upper_bound_does_not_change_filter_results(spark):
    rng = random.Random(2)
    vocabulary = corpus.generate_text(2, 12).split()
    texts = [
        " ".join(rng.choices(vocabulary[: 1 + n % 12], k=n % 41)) for n in range(500)
    ]
    # The bound is exact when one trigram occurs twice: 6 repeated words of 12 pass, 6 of 11 fail.
    texts += ["a b c 1 2 3 a b c 4 5 6", "a b c 1 2 3 a b c 4 5"]
    rows = corpus.make_edge_case_documents() + [
        (n, text, "drawn") for n, text in enumerate(texts)
    ]
    filtered = quality.filter_by_quality(
        corpus.make_documents(spark, rows), [quality.REPEATED_PHRASES]
    )
    expected = [
        row
        for row in rows
        if 2 * compute_expected_metrics(row[1])[-1]
        <= compute_expected_metrics(row[1])[0]
    ]
    assert 100 < len(expected) < len(rows) - 50
    assert Counter(map(tuple, filtered.collect())) == Counter(expected)


def test_expensive_metric_is_skipped_when_upper_bound_passes(spark):
    def raise_if_evaluated(tokens):
        return raise_error(concat_ws(" ", lit("counted"), tokens))

    expensive_metric = Metric(
        "costly",
        quality.N_WORDS.view,
        raise_if_evaluated,
        at_most=lambda tokens: lit(1),
    )
    rules = [quality.make_ratio_rule("half", expensive_metric, quality.N_WORDS, 50)]
    assert (
        quality.apply_cascade(corpus.make_documents(spark, [(1, "two words")]), rules)
        .first()
        .kept
    )
    with pytest.raises(Exception, match="counted one"):
        quality.apply_cascade(
            corpus.make_documents(spark, [(1, "one")]), rules
        ).collect()


def test_each_default_rule_rejects_a_violating_document(spark):
    words = corpus.generate_text(1, 100).split()
    text_by_rule = {
        None: " ".join(words[:50]),
        "too_short": " ".join(words[:49]),
        "repeated_phrases": " ".join(words[:26] * 2 + words[26:74]),
        "repeated_lines": "".join(
            corpus.generate_text(n, 30) + "\nmenu\nhome\n" * 2 for n in range(4)
        ),
        "symbols": " ".join(word + "$$" for word in words),
        "bullet_list": "\n".join(f"- {corpus.generate_text(n, 10)}" for n in range(10)),
        "cut_off_lines": "\n".join(
            f"{corpus.generate_text(n, 10)}... " for n in range(10)
        ),
        "word_length": " ".join(word * 3 for word in words),
        "few_letters": " ".join(words[:60] + [str(n) for n in range(1000, 1020)]),
    }
    docs = corpus.make_documents(
        spark, [(0, text, rule) for rule, text in text_by_rule.items()]
    )
    for row in quality.evaluate_quality(docs).collect():
        assert (row.rejected_by, row.kept) == (row.source, row.source is None)


def test_rules_are_ordered_by_rejections_per_cost():
    slow_selective, fast, fast_nonselective, slow_nonselective = quality.DEFAULT_RULES[
        :4
    ]
    profiles = [
        RuleProfile(slow_nonselective, 0.0, 900),
        RuleProfile(slow_selective, 0.6, 1000),
        RuleProfile(fast_nonselective, 0.0, 5),
        RuleProfile(fast, 0.1, 10),
    ]
    assert quality.order_rules_by_efficiency(profiles) == [
        fast,
        slow_selective,
        fast_nonselective,
        slow_nonselective,
    ]


def test_profile_rules_estimates_cost_and_selectivity(spark):
    rows = [(n, corpus.generate_text(n, 5000 if n % 4 else 10)) for n in range(80)]
    byte_length = Metric("n_bytes", quality.whole, octet_length)
    min_bytes_rule = Rule("few_bytes", (byte_length,), lambda n: n < 500)
    docs = corpus.make_documents(spark, rows)
    expensive, cheap = quality.profile_rules(
        docs, [quality.REPEATED_PHRASES, min_bytes_rule]
    )
    assert (expensive.rejection_rate, cheap.rejection_rate) == (0, 0.25)
    assert expensive.nanoseconds > cheap.nanoseconds > 0


def test_cascade_short_circuits_after_first_rejection(spark):
    def raise_if_short(words):
        return when(size(words) < 50, raise_error("reached")).otherwise(0)

    raising_rule = Rule(
        "trap", (Metric("trap", quality.words, raise_if_short),), lambda n: n > 0
    )
    docs = corpus.make_documents(
        spark, [(1, "short"), (2, corpus.generate_text(2, 60))]
    )
    evaluated = quality.apply_cascade(docs, [quality.TOO_SHORT, raising_rule])
    assert {row.doc_id: row.kept for row in evaluated.collect()} == {1: False, 2: True}
    with pytest.raises(Exception, match="reached"):
        quality.apply_cascade(docs, [raising_rule, quality.TOO_SHORT]).collect()


def test_filter_results_are_independent_of_rule_order_and_sample(spark, small_dir):
    docs = queries.read(spark, small_dir, "documents")
    reverse_filtered = quality.apply_cascade(docs, quality.DEFAULT_RULES[::-1]).filter(
        "kept"
    )
    filtered = quality.filter_by_quality(docs, sample_rows=5)
    assert sorted(filtered.collect()) == sorted(
        reverse_filtered.select(*docs.columns).collect()
    )
    assert "Exchange" not in corpus.get_executed_plan(
        filtered
    ) and not corpus.uses_python_udf(filtered)


def test_quality_verdicts_match_labels(spark, medium_dir):
    labels = queries.read(spark, medium_dir, "labels")
    evaluated = (
        queries.quality_verdicts(spark, medium_dir).join(labels, "doc_id").collect()
    )
    assert all(
        row.kept == (row.quality == 1 and not row.base_failed) for row in evaluated
    )
    assert any(row.quality == 0 and not row.base_failed for row in evaluated)


def test_extra_columns_and_empty_input(spark):
    docs = corpus.add_conflicting_columns(
        corpus.make_documents(spark, [(1, corpus.generate_text(1, 60))]), "KEPT"
    )
    evaluated = quality.evaluate_quality(docs).collect()
    assert (
        corpus.are_conflicting_columns_preserved(evaluated)
        and evaluated[0].kept is True
    )
    assert quality.filter_by_quality(docs).collect() == docs.collect()
    assert quality.evaluate_quality(corpus.make_documents(spark, [])).collect() == []
    assert quality.filter_by_quality(docs, rules=[]).count() == 1


def test_quality_verdicts_match_reference_sql(spark, medium_dir, tmp_path):
    corpus.make_documents(spark, corpus.make_edge_case_documents()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for data_dir in (medium_dir, str(tmp_path)):
        result = queries.quality_verdicts(spark, data_dir)
        assert_matches_sql(result, queries.QUALITY_VERDICTS_SQL, data_dir)
