"""Distributed ranking and top-k operators that avoid sorting a whole group in one task."""

from collections.abc import Sequence
from itertools import accumulate, groupby
from numbers import Integral

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    try_divide,
)

from farelex.operators.checkpoints import checkpoint
from farelex.operators.frames import long_array

SortOrder = Sequence[Column | str]

# Largest values of k delegated to Spark's built-in top-k operators.
MAX_LIMIT = 100_000
MAX_GROUP_LIMIT = 1_000


def validate_row_count(name: str, value: object) -> int:
    """Return ``value`` if it is a non-negative integer, and raise ``ValueError`` otherwise."""
    if isinstance(value, bool) or not isinstance(value, Integral) or value < 0:
        raise ValueError(
            f"{name} must be a whole number that is not negative, got {value!r}"
        )
    return int(value)


def get_top_k(df: DataFrame, k: int, order_by: SortOrder) -> DataFrame:
    """Return the first ``k`` rows sorted by ``order_by``, with a ``rank`` column."""
    k = validate_row_count("k", k)
    candidates = df.orderBy(*order_by).limit(k) if k <= MAX_LIMIT else df
    return add_rank(candidates, order_by).filter(col("rank") <= k)


def get_top_k_per_group(
    df: DataFrame, k: int, order_by: SortOrder, within: Sequence[str]
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order_by``, with a ``rank`` column.

    Each group is limited to ``k`` rows per partition before the final shuffle, so large groups do
    not cause skew. For small ``k``, Spark applies this optimization itself.
    """

    def filter_top_k(candidates: DataFrame, *group_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order_by)
        )
        return candidates.withColumn("rank", row_number).filter(col("rank") <= k)

    if validate_row_count("k", k) > MAX_GROUP_LIMIT:
        df = filter_top_k(
            df.withColumn("_part", spark_partition_id()), *within, "_part"
        ).drop("_part")
    return filter_top_k(df, *within).withColumn("rank", col("rank").cast("long"))


def add_rank(
    df: DataFrame, order_by: SortOrder, within: Sequence[str] = ()
) -> DataFrame:
    """Sort by ``order_by`` and add a one-based row number as ``rank``.

    Rows are range-partitioned, and each partition is offset by the row count of those before it.
    Numbering restarts for each value of ``within``, which is meant for a few large groups such as
    months. Only one count per partition and group is collected to the driver.
    """
    sorted_df = _sort_into_partitions(df, [*within, *order_by])
    runs = _runs(sorted_df, within)
    return sorted_df.select(*df.columns, _build_rank_column(runs, within).alias("rank"))


def add_rank_and_cumulative_share(
    df: DataFrame, order_by: SortOrder, weight: str
) -> DataFrame:
    """Add ``rank`` and ``cumulative_share``, the running fraction of an integer weight column."""
    sorted_df = _sort_into_partitions(df, order_by)
    runs = _runs(sorted_df, (), F.sum(weight).alias("_weight"))
    *offsets, total = accumulate((run["_weight"] for run in runs), initial=0)
    window = (
        Window.partitionBy("_part")
        .orderBy("_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = _lookup_by_partition(runs, offsets) + F.sum(weight).over(window)
    return sorted_df.select(
        *df.columns,
        _build_rank_column(runs, ()).alias("rank"),
        try_divide(running_total, lit(total)).alias("cumulative_share"),
    )


def _sort_into_partitions(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort and checkpoint ``df``, adding partition IDs and row IDs consecutive per partition."""
    id_cols = {"_part": spark_partition_id(), "_id": monotonically_increasing_id()}
    return checkpoint(df.orderBy(*order_by).withColumns(id_cols))


def _runs(
    sorted_df: DataFrame, within: Sequence[str], *extra_aggs: Column
) -> list[Row]:
    """Collect the size and first ID of each run (one group in one partition), in sort order."""
    runs = sorted_df.groupBy("_part", *within).agg(
        F.min("_id").alias("_first_id"), count("*").alias("_size"), *extra_aggs
    )
    return sorted(runs.collect(), key=lambda run: run["_first_id"])


def _build_rank_column(runs: list[Row], within: Sequence[str]) -> Column:
    """Build the one-based rank from a row's global sort position and its group's start offset."""
    starts = list(accumulate((run["_size"] for run in runs), initial=0))
    offsets = [start - run["_first_id"] for run, start in zip(runs, starts)]
    position = col("_id") + _lookup_by_partition(runs, offsets)
    if not within or not runs:
        return position + 1
    groups = groupby(
        zip(runs, starts), key=lambda pair: [pair[0][name] for name in within]
    )
    first_runs = [next(group_runs) for _, group_runs in groups]
    cases = " ".join(
        f"WHEN _id >= {run['_first_id']} THEN {start}"
        for run, start in first_runs[::-1]
    )
    return position - expr(f"CASE {cases} END") + 1


def _lookup_by_partition(runs: list[Row], values: Sequence[int]) -> Column:
    """Map each row's partition ID to the value given for that partition's runs."""
    by_partition = {run["_part"]: value for run, value in zip(runs, values)}
    lookup_array = long_array(
        by_partition.get(partition_id, 0)
        for partition_id in range(max(by_partition, default=0) + 1)
    )
    return get(lookup_array, "_part")
