"""Test data builders for trips, texts and word lists, and helpers for inspecting results."""

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelex.sources.tables import SCHEMAS
from farelex.sources.word_lists import WordLists

# These settings force small inputs through the code paths used for large data.
LARGE_DATA_SETTINGS = {
    "spark.farelex.broadcastBytes": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_df(spark: SparkSession, schema: str, data) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is a DDL string or a known table name."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [dict(zip(struct.names, row)) for row in data]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order and rounding floats to six decimal places."""
    selected = df.select(*columns) if columns else df
    return [
        tuple(round(value, 6) if isinstance(value, float) else value for value in row)
        for row in selected.collect()
    ]


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset for order-insensitive comparison."""
    return Counter(rows(df, *columns))


def count_rows_on_disk(folder) -> int:
    """Count the rows in all Parquet files under a folder, recursively."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(folder).rglob("*.parquet")
    )


def count_rows_scanned(df: DataFrame) -> int:
    """Run a shuffle-free query and count the rows its scan reads after data skipping."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def count_rows_shuffled(df: DataFrame) -> int:
    """Run a query and count the rows it shuffles after its last checkpoint."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def make_timestamp(offset_minutes: float | None, month: int = 1) -> datetime | None:
    """Return the timestamp ``offset_minutes`` after the start of ``month`` in 2022."""
    return (
        None
        if offset_minutes is None
        else datetime(2022, month, 1) + timedelta(minutes=offset_minutes)
    )


def make_trip(
    vendor=1, month=1, start=0, end=10, miles=1.0, pu=10, do=20, paid=2, amount=5.0
) -> tuple:
    """Build one row of the trip table. ``paid`` is the payment type code."""
    timestamps = make_timestamp(start, month), make_timestamp(end, month)
    return (vendor, month, *timestamps, miles, pu, do, paid, amount, 4.0, 0.0, 1, "N")


EDGE_TRIPS = [
    make_trip(1, 1, 600, 620, 4.0, 10, 20, 1, 20.0),
    make_trip(1, 1, 690, 660, 6.0, 10, 30, 0, -30.0),
    make_trip(1, 1, 720, 720, 2.0, 10, 40, 2, 5.0),
    make_trip(1, 1, 780, 780, 0.0, 15, 15, 3, -7.0),
    make_trip(1, 2, 540, 550, 2.0, 10, 20, 2, 14.0),
    make_trip(1, 2, 570, 570, 0.0, 11, 11, 1, 1.25),
    make_trip(1, 3, 480, None, 1.0, 10, 20, None, 6.0),
    make_trip(2, 1, 600, 630, 10.0, 10, 20, 1, 59.9),
    make_trip(2, 2, 840, 840, 0.0, 12, 12, 2, 3.0),
    make_trip(2, 1, 900, 905, -2.0, 10, 20, 4, 4.1),
    make_trip(None, 1, 960, 970, 1.0, 10, 20, 2, 6.0),
    make_trip(None, 1, 1020, 1020, 0.0, 13, 13, 2, 2.0),
    make_trip(1, 3, 1080, 1080, 3.0, None, 20, 2, None),
]

EDGE_TEXT = [
    '"The kings loved the King\'s leaves."',
    "Love,  loving; LOVES!",
    "I'll go,now (well-met) don't",
    "men done quickly good brave",
    "",
    "king\tmen",
]


def text_lines(spark: SparkSession, *works: list[str | None]) -> DataFrame:
    """Create a ``text_lines`` DataFrame, numbering the works and their lines from 1."""
    numbered_lines = [
        (w, n, line)
        for w, work in enumerate(works, 1)
        for n, line in enumerate(work, 1)
    ]
    return make_df(spark, "text_lines", numbered_lines)


def make_english_lists(spark: SparkSession) -> WordLists:
    """Build minimal word lists that cover every branch of lemmatization and POS tagging."""
    lemmas = {
        ("n", "n"): "king love leaf leave man good",
        ("v", "v"): "love leave do",
        ("a", "a"): "good ill",
        ("a", "s"): "brave",
        ("r", "r"): "quickly",
    }
    rules = [("n", 1, "s", ""), ("n", 2, "ves", "f"), ("n", 3, "men", "man")]
    rules += [("v", 1, "s", ""), ("v", 2, "ed", "e"), ("v", 3, "ing", "e")]
    entries = [
        (lemma, *pos_tags)
        for pos_tags, words in lemmas.items()
        for lemma in words.split()
    ]
    return WordLists(
        make_df(
            spark, "stop_words", [("the",), ("do",), ("i'll",), ("don't",), ("the",)]
        ),
        make_df(spark, "lexicon", entries),
        make_df(spark, "irregular_forms", [("done", "v", "do")] * 2),
        make_df(spark, "suffix_rules", rules),
    )
