"""Small helpers for combining DataFrames and constants."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    nulls = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*nulls).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of ``df`` as a scalar subquery, for use in any other query."""
    return df.agg(aggregate).scalar()


def with_global_aggregate(
    df: DataFrame, name: str, aggregate: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Add a column with an aggregate over all rows, or over each of a few large groups.

    Unlike a window, this never moves a whole group to one task. One row per group is broadcast, so
    ``within`` must be non-null, low-cardinality columns, such as months or scenarios.
    ``df`` is read twice and should be checkpointed.
    """
    if not within:
        return df.withColumn(name, global_aggregate(df, aggregate))
    return df.join(
        broadcast(df.groupBy(*within).agg(aggregate.alias(name))), list(within)
    )


def long_array(values: Iterable[int]) -> Column:
    """Build an ``array<bigint>`` literal from one SQL expression, avoiding a call per element."""
    return expr(f"array({', '.join(map(str, values))})").cast("array<bigint>")
