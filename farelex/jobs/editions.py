"""Corpus tables that are updated incrementally as new editions of works are uploaded.

A work's latest upload, by timestamp and then by id, replaces its full text. The store tracks each
work's current edition and commits that metadata together with the data. Merges are therefore
idempotent and order-independent, and an interrupted job can safely be rerun.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from farelex.operators.checkpoints import checkpoint
from farelex.operators.lookup import Lookup
from farelex.sources.store import Table, TableStore
from farelex.sources.text_files import deduplicate_uploads, split_lines
from farelex.sources.upserts import upsert_totals
from farelex.text.lexicon import Lemmatizer
from farelex.text.works import work_word_counts

CORPUS = Table("corpus", key=("work_id",), sort_by=("line_no",))
WORK_WORDS = Table("work_words", key=("work_id",), sort_by=("word",))
WORD_COUNTS = Table("word_counts", key=("word",))

_EDITION_SCHEMA = "work_id bigint, uploaded_at timestamp_ntz, upload_id bigint"


class EditionTable(ABC):
    """Base class for persisted tables derived from the current edition of each work."""

    table: Table

    def __init__(self, store: TableStore):
        self.store = store
        self.editions = Table(
            f"{self.table.name}_editions", key=("work_id",), schema=_EDITION_SCHEMA
        )

    def start(self, lines: DataFrame) -> None:
        """Initialize the table from the original corpus if it does not already exist."""
        if not self.store.has(self.table):
            with self.store.update():
                self._save_original(lines)

    def merge(self, uploads: DataFrame) -> None:
        """Merge the uploads that are newer than the stored edition of their work."""
        new_editions = Lookup(self._newer_editions(uploads), ["work_id"])
        if new_editions.table.isEmpty():
            return
        new_uploads = deduplicate_uploads(uploads).join(
            new_editions.table, "upload_id", "left_semi"
        )
        with self.store.update():
            self._replace_works(
                new_editions, split_lines(new_uploads.drop("uploaded_at"))
            )
            self.store.upsert(self.editions, new_editions.table)

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self.store.read(self.table)

    def _newer_editions(self, uploads: DataFrame) -> DataFrame:
        """Return each work's latest upload if newer than any stored edition, without reading text."""
        incoming = Lookup(_get_latest_editions(uploads), ["work_id"])
        stored_df = self.store.look_up(self.editions, incoming).toDF(
            "work_id", "saved_at", "saved_id"
        )
        is_newer = "saved_id IS NULL OR (uploaded_at, upload_id) > (saved_at, saved_id)"
        joined_df = incoming.table.join(stored_df, "work_id", "left")
        return joined_df.filter(is_newer).drop("saved_at", "saved_id")

    @abstractmethod
    def _save_original(self, lines: DataFrame) -> None:
        """Perform the initial load of the table."""

    @abstractmethod
    def _replace_works(self, works: Lookup, lines: DataFrame) -> None:
        """Replace the data for ``works``, using ``lines`` as their full text."""


class CorpusTable(EditionTable):
    """Table of each work's lines and their source ``upload_id``, which is null for original lines."""

    table = CORPUS

    def _save_original(self, lines: DataFrame) -> None:
        self.store.replace(
            CORPUS, lines.withColumn("upload_id", lit(None).cast("long"))
        )

    def _replace_works(self, works: Lookup, lines: DataFrame) -> None:
        self.store.upsert(CORPUS, lines, cleared=works.table)


class WordCountsTable(EditionTable):
    """Table of each word's total frequency (``count``) and document frequency (``works``).

    Per-work counts are stored in a second table. Merging an edition subtracts the previous
    edition's counts from the totals and adds the new ones, so no other text is rescanned.
    """

    table = WORD_COUNTS

    def __init__(self, store: TableStore, lemmatizer: Lemmatizer):
        super().__init__(store)
        self.lemmatizer = lemmatizer

    def _save_original(self, lines: DataFrame) -> None:
        self.store.replace(WORK_WORDS, work_word_counts(lines, self.lemmatizer))
        self.store.replace(
            WORD_COUNTS,
            _sum_count_deltas(_to_count_deltas(self.store.read(WORK_WORDS), 1)),
        )

    def _replace_works(self, works: Lookup, lines: DataFrame) -> None:
        old_counts = self.store.look_up(WORK_WORDS, works)
        new_counts = checkpoint(work_word_counts(lines, self.lemmatizer))
        deltas = _sum_count_deltas(
            _to_count_deltas(new_counts, 1).unionByName(
                _to_count_deltas(old_counts, -1)
            )
        )
        nonzero_deltas = deltas.filter("count != 0 OR works != 0")
        upsert_totals(self.store, WORD_COUNTS, nonzero_deltas, keep=col("count") > 0)
        self.store.upsert(WORK_WORDS, new_counts, cleared=works.table)


def _get_latest_editions(editions: DataFrame) -> DataFrame:
    latest = F.max(struct("uploaded_at", "upload_id")).alias("latest")
    return editions.groupBy("work_id").agg(latest).select("work_id", "latest.*")


def _to_count_deltas(work_words: DataFrame, sign: int) -> DataFrame:
    return work_words.selectExpr("word", f"{sign} * count AS count", f"{sign} AS works")


def _sum_count_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("word").agg(
        F.sum("count").alias("count"), F.sum("works").alias("works")
    )
