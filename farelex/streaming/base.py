"""Base classes for streaming jobs, providing checkpoint recovery and exactly-once updates."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from farelex.sources.store import TableStore

PROGRESS_FOLDER = "_progress"

# Spark's thread-local property for the query ID, which is stable for the life of the checkpoint.
_STREAM_ID = "sql.streaming.queryId"


class StreamJob(ABC):
    """A streaming job that stores its output and checkpoint in a dedicated directory, ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def start(self, stream: DataFrame, every: str = "1 minute") -> StreamingQuery:
        """Start a query that resumes ``stream`` from the last checkpoint and runs until stopped."""
        return self._resuming(stream).trigger(processingTime=every).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self._resuming(stream).trigger(availableNow=True).start().awaitTermination()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last committed batch."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a stream writer configured with the job's sink."""

    def _resuming(self, stream: DataFrame) -> DataStreamWriter:
        return self._writer(stream).option(
            "checkpointLocation", f"{self.path}/{PROGRESS_FOLDER}"
        )


class IncrementalMergeJob(StreamJob):
    """A streaming job that merges each micro-batch into stored tables.

    These jobs accept arbitrarily late data, so a watermark could never evict state, and Spark's
    state store would only duplicate the output. The stored tables serve as the state instead.
    The batch ID is committed with them, so replayed batches are skipped.
    """

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch, skipping it if it has already been applied."""
        store = TableStore(batch.sparkSession, self.path)
        stream_id = batch.sparkSession.sparkContext.getLocalProperty(_STREAM_ID)
        if store.notes.get("stream_id", stream_id) != stream_id:
            raise RuntimeError(
                f"The tables in {self.path} were built from other saved progress"
            )
        if batch_id > store.notes.get("batch_id", -1):
            with store.update():
                self._fold(store, batch)
                store.notes.update(stream_id=stream_id, batch_id=batch_id)

    def store(self) -> TableStore:
        """Return the job's table store as of the last committed batch."""
        return TableStore(self.spark, self.path)

    @abstractmethod
    def _fold(self, store: TableStore, batch: DataFrame) -> None:
        """Write the changes from one micro-batch to the store."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.apply)
