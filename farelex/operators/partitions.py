"""Shuffle partition sizing that keeps tasks small as the input grows."""

import math

from pyspark.sql import SparkSession

ROWS_PER_TASK = 500_000


def get_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the session's shuffle partition count, raised if needed to meet ``ROWS_PER_TASK``."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(row_count / ROWS_PER_TASK),
    )
