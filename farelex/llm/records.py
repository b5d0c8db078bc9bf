"""Stream partitions through Python as dict records, using Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_ROWS = 2_048
BATCH_BYTES = 4 << 20


def map_records(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's rows as dicts. It must yield dicts matching ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_records(func(_iter_records(batches))):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)
        # The worker is reused across tasks and would otherwise hold this memory in later stages.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def chunk_records(
    records: Iterable[dict], max_rows: int = BATCH_ROWS, most_bytes: int = BATCH_BYTES
) -> Iterator[list[dict]]:
    """Yield chunks of records, flushing when the row count or string and binary size hits a limit."""
    chunk, size = [], 0
    for record in records:
        chunk.append(record)
        size += sum(
            len(value) for value in record.values() if isinstance(value, (str, bytes))
        )
        if len(chunk) >= max_rows or size >= most_bytes:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), BATCH_ROWS):
            yield from batch.slice(start, BATCH_ROWS).to_pylist()
