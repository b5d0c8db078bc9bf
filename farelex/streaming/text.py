"""Streaming jobs for text. The word lists must stay the same for the life of a job's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, trunc

from farelex.operators.checkpoints import checkpoint
from farelex.operators.lookup import Lookup
from farelex.operators.ranking import validate_row_count, get_top_k_per_group
from farelex.sources.store import Table, TableStore
from farelex.sources.text_files import deduplicate_uploads, split_lines
from farelex.sources.upserts import upsert_totals
from farelex.streaming.base import IncrementalMergeJob
from farelex.text.frequency import tag_tokens
from farelex.text.lexicon import Lemmatizer
from farelex.text.tokens import count_tokens

TAGGED_COUNTS = Table(
    "tagged_counts",
    key=("word", "category"),
    schema="word string, category string, count bigint",
)
SEEN_UPLOADS = Table("seen_uploads", key=("upload_id",), schema="upload_id bigint")
WEEKLY_COUNTS = Table("weekly_counts", key=("week_start", "word"))
WEEKLY_TOP = Table(
    "weekly_top_words",
    key=("week_start",),
    schema="week_start date, word string, count bigint, rank bigint",
)


class WordCounts(IncrementalMergeJob):
    """Maintains running counts by lemma and category over a stream of lines."""

    def __init__(self, spark: SparkSession, path: str, lemmatizer: Lemmatizer):
        super().__init__(spark, path)
        self.lemmatizer = lemmatizer

    def result(self) -> DataFrame:
        """Return ``word``, ``category`` and ``count`` for all lines processed so far."""
        return self.store().read(TAGGED_COUNTS)

    def _fold(self, store: TableStore, batch: DataFrame) -> None:
        tokens = self.lemmatizer.annotate(count_tokens(batch))
        changes = tokens.groupBy(*TAGGED_COUNTS.key).agg(F.sum("count").alias("count"))
        upsert_totals(store, TAGGED_COUNTS, changes)


class WeeklyTopWords(IncrementalMergeJob):
    """Maintains the ``n`` most frequent lemmas per week over a stream of uploads.

    Each upload is counted once, even if it arrives late or repeatedly. A batch re-ranks only the
    weeks that it affects.
    """

    def __init__(
        self, spark: SparkSession, path: str, lemmatizer: Lemmatizer, n: int = 10
    ):
        super().__init__(spark, path)
        self.lemmatizer = lemmatizer
        self.n = validate_row_count("n", n)

    def result(self) -> DataFrame:
        """Return the committed weekly rankings. ``week_start`` is a Monday."""
        return self.store().read(WEEKLY_TOP)

    def _fold(self, store: TableStore, batch: DataFrame) -> None:
        week_start = trunc(col("uploaded_at").cast("date"), "week").alias("week_start")
        upload_ids = Lookup(batch.select("upload_id").distinct(), ["upload_id"])
        new_ids = upload_ids.table.join(
            store.look_up(SEEN_UPLOADS, upload_ids), "upload_id", "anti"
        )
        uploads = deduplicate_uploads(batch.select("upload_id", week_start, "raw_text"))
        tokens = tag_tokens(
            split_lines(uploads.join(new_ids, "upload_id")), self.lemmatizer
        )
        changes = checkpoint(tokens.groupBy(*WEEKLY_COUNTS.key).count())
        upsert_totals(store, WEEKLY_COUNTS, changes)
        affected_weeks = Lookup(changes.select("week_start").distinct(), ["week_start"])
        counts = store.look_up(WEEKLY_COUNTS, affected_weeks)
        top_words = get_top_k_per_group(
            counts, self.n, [desc("count"), "word"], within=["week_start"]
        )
        store.upsert(WEEKLY_TOP, top_words)
        store.upsert(SEEN_UPLOADS, new_ids)
