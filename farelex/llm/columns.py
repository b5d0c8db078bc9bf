"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    explode,
    from_json,
    lit,
    regexp_replace,
    sha2,
    shiftright,
    size,
    split,
    substring,
    transform,
    unhex,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(col_name: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def cast_null_columns(rows: DataFrame, **dtypes: str) -> DataFrame:
    """Cast the named columns if they are ``void``, since ``void`` join keys never match."""
    void_cols = {name for name, dtype in rows.dtypes if dtype == "void"} & dtypes.keys()
    return rows.withColumns({name: col(name).cast(dtypes[name]) for name in void_cols})


def words(text: Column) -> Column:
    """Return the matches of ``WORD_PATTERN``. Splitting on a space is faster than matching."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def word_count(text: Column) -> Column:
    """Count the words in the text, as split by ``words``."""
    return size(words(text)).cast("long")


def digest(text: Column) -> Column:
    """Return the first 16 bytes of the text's SHA-256 hash, for use as a join key."""
    return substring(unhex(sha2(text, 256)), 1, 16)


def hash_to_unit_interval(hash_col: Column) -> Column:
    """Map a 64-bit hash to the interval [0, 1), preserving order."""
    return shiftright(hash_col, 12) / float(1 << 52) + 0.5


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Without this binding, an expression referenced in an array function's lambda is re-evaluated
    for every element.
    """
    return transform(array(value), lambda x: body(x))[0]


def constant_table(
    spark: SparkSession, rows: Sequence[Sequence[str]], col_names: Sequence[str]
) -> DataFrame:
    """Embed a small table of strings in the query plan, so reading it needs no Python worker."""
    rows_array = from_json(lit(json.dumps(rows)), "array<array<string>>")
    exploded_df = spark.range(1, numPartitions=1).select(
        explode(rows_array).alias("row")
    )
    return exploded_df.select(
        *(col("row")[i].alias(name) for i, name in enumerate(col_names))
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


class PassthroughColumns:
    """Temporary aliases that keep input columns from colliding with an operator's own columns.

    Select ``stowed`` to apply the aliases and ``restored`` to restore the original names. An input
    column named in ``output_cols`` is dropped in favour of the operator's output.
    """

    def __init__(self, rows: DataFrame, output_cols: Iterable[str] = ()):
        replaced_names = set(output_cols)
        names = [name for name in rows.columns if name.lower() not in replaced_names]
        quoted_cols = [col("`" + name.replace("`", "``") + "`") for name in names]
        self.names = [f"_carried_{i}" for i in range(len(names))]
        self.stowed = [
            column.alias(alias) for column, alias in zip(quoted_cols, self.names)
        ]
        self.restored = [
            col(alias).alias(name) for alias, name in zip(self.names, names)
        ]
