"""Queries that publish and maintain the corpus tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import month

from farelex.jobs import text_tables
from farelex.jobs.editions import CorpusTable, WordCountsTable
from farelex.plans import inputs
from farelex.plans.text_steps import (
    ANNOTATED_SQL,
    LINE_TOKENS_SQL,
    UPLOADED_LINES_SQL,
    WORDS_SQL,
)
from farelex.sources.word_lists import WordLists


def lemma_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the lookup table that maps each inflected form to its candidate lemmas."""
    store = inputs.create_scratch_store(spark, "lemma-forms")
    return text_tables.publish_lemma_forms(WordLists.read(spark, data_dir), store)


def normalize_and_tag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the corpus as lemmatized tokens with part-of-speech tags."""
    store = inputs.create_scratch_store(spark, "tagged-tokens")
    return text_tables.publish_tagged_tokens(
        *inputs.load_corpus(spark, data_dir), store
    )


TAGGED_TOKENS_SQL = (
    f"SELECT work_id, line_no, token_no, word, category FROM ({WORDS_SQL})"
)


def word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an inverted index from each lemma to the works and lines that contain it."""
    store = inputs.create_scratch_store(spark, "word-index")
    return text_tables.publish_word_index(*inputs.load_corpus(spark, data_dir), store)


WORD_INDEX_SQL = f"""
SELECT word, work_id, count(*) AS count, list_sort(list(DISTINCT line_no)) AS line_nos
FROM ({WORDS_SQL}) GROUP BY ALL
"""


def merge_text_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each work's latest upload into the corpus table, replacing any existing lines."""
    corpus_table = CorpusTable(inputs.create_scratch_store(spark, "corpus"))
    corpus_table.start(inputs.load_lines(spark, data_dir))
    corpus_table.merge(inputs.uploads(spark, data_dir))
    return corpus_table.read()


CURRENT_EDITIONS_SQL = f"""
SELECT *, NULL::BIGINT AS upload_id FROM text_lines ANTI JOIN text_uploads USING (work_id)
UNION ALL BY NAME
FROM ({UPLOADED_LINES_SQL}) WHERE upload_id IN (
    SELECT last(upload_id ORDER BY uploaded_at, upload_id) FROM text_uploads GROUP BY work_id)
"""


def update_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lemma frequency table and merge the uploads into it in two half-year batches."""
    lines, lemmatizer = inputs.load_corpus(spark, data_dir)
    counts_table = WordCountsTable(
        inputs.create_scratch_store(spark, "word-counts"), lemmatizer
    )
    counts_table.start(lines)
    uploads = inputs.uploads(spark, data_dir)
    in_first_half = month("uploaded_at") <= 6
    counts_table.merge(uploads.filter(in_first_half))
    counts_table.merge(uploads.filter(~in_first_half))
    return counts_table.read()


CURRENT_WORD_COUNTS_SQL = f"""
WITH found AS (SELECT work_id, unnest({LINE_TOKENS_SQL}) AS token FROM ({CURRENT_EDITIONS_SQL}))
SELECT word, count(*) AS count, count(DISTINCT work_id) AS works FROM ({ANNOTATED_SQL}) GROUP BY ALL
"""
