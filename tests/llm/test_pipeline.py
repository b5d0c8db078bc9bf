"""End-to-end tests for the corpus pipeline. All texts are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from farelex.llm import queries
from tests.llm import corpus


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [(n, corpus.generate_text(n, 60 + n), f"s{n % 3}") for n in range(90)]
    duplicates = [
        (100 + n, text.replace(" ", "  "), source) for n, text, source in clean[:20]
    ]
    low_quality = [(200, "too short", "s0"), (201, "buy it now " * 40, "s1")]
    docs = corpus.make_documents(spark, clean + duplicates + low_quality)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        stage_outputs[name] = docs.collect()
    filtered, deduplicated, mixed, pieces = stage_outputs.values()
    assert sorted(filtered) == clean + duplicates
    assert sorted(deduplicated) == clean
    doc_counts = Counter(row.doc_id for row in mixed)
    assert set(mixed) < set(deduplicated) and set(doc_counts.values()) == {1, 2}
    word_counts = [
        sum(len(row.text.split()) for row in rows) for rows in (deduplicated, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.02)
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == doc_counts


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_conflicting_columns(spark, name, stage):
    docs = corpus.make_documents(spark, corpus.make_edge_case_documents())
    docs = corpus.add_conflicting_columns(
        docs, "kept", "size", "position", "progress", "file"
    )
    result = stage(spark, docs, "")
    rows = result.collect()
    if name == "packing":
        assert sum(row.start == 0 for row in rows) == len(
            corpus.make_edge_case_documents()
        )
    else:
        assert (
            result.dtypes == docs.dtypes
            and corpus.are_conflicting_columns_preserved(rows)
        )
        assert {row[:3] for row in rows} <= set(corpus.make_edge_case_documents())


def test_run_packs_only_documents_that_pass_quality_rules(spark, small_dir):
    accepted_ids = {
        row.doc_id
        for row in queries.quality_verdicts(spark, small_dir).collect()
        if row.kept
    }
    packed_ids = {
        piece.doc_id for piece in corpus_pipeline.run(spark, small_dir).collect()
    }
    assert packed_ids <= accepted_ids and len(packed_ids) > len(accepted_ids) / 2


def test_run_handles_empty_input(spark, tmp_path):
    corpus.make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
