"""Deterministic pseudorandom numbers for rows with no key, generated without a shuffle."""

import math
from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    when,
    xxhash64,
)

# A Poisson(1) sample exceeds this with probability below 2**-53.
_MAX_POISSON_COUNT = 17


def row_position(df: DataFrame) -> Column:
    """Return a row ID that distinguishes even duplicate rows.

    For direct Parquet scans it is a hash of the file name and row index, so it does not depend on
    how files are split into tasks. For other inputs it depends on the partitioning.
    """
    file_row_id = xxhash64("_metadata.file_name", "_metadata.row_index")
    try:
        df.select(file_row_id)
    except AnalysisException:
        return monotonically_increasing_id()
    return file_row_id


def hash_uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic uniform value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / 2.0**53


def poisson_count(uniform_col: str) -> Column:
    """Convert a column of ``hash_uniform`` values to Poisson(1) samples using the inverse CDF."""
    pmf = (1 / (math.e * math.factorial(count)) for count in range(_MAX_POISSON_COUNT))
    cases = (
        when(col(uniform_col) < cdf, count) for count, cdf in enumerate(accumulate(pmf))
    )
    return coalesce(*cases, lit(_MAX_POISSON_COUNT))
