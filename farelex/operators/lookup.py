"""Join large, possibly skewed DataFrames to lookup tables with one row per key."""

import copy
from collections.abc import Sequence
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from farelex.operators.checkpoints import checkpoint
from farelex.operators.frames import global_aggregate

BROADCAST_SETTING = "spark.farelex.broadcastBytes"
BROADCAST_BYTES = 64 << 20

MAX_HOT_KEYS = 2_000
HOT_KEY_SAMPLE_FRACTION = 0.01

# Maximum number of values in an IN predicate pushed down to a file scan.
PUSHED_VALUES = 200

# A Bloom filter has at most 2**20 words of 64 bits.
BLOOM_WORD_BITS = 20


def fits_broadcast(table: DataFrame) -> bool:
    """Measure ``table`` and tell whether it is within ``spark.farelex.broadcastBytes``.

    Nested columns are not measured, so a table that has any never fits.
    """
    row_bytes = lit(16 + 8 * len(table.columns)).cast("long")
    for field in table.schema:
        if isinstance(field.dataType, ArrayType | MapType | StructType):
            return False
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += coalesce(octet_length(field.name), lit(0))
    max_bytes = int(
        table.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES))
    )
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


class JoinSide:
    """The large side of a join, reusable across lookup tables with one row per key.

    With ``broadcast``, the rows are not shuffled; the caller must check that the lookup table fits.
    Otherwise a salted shuffle join spreads each hot key over multiple tasks and replicates the
    matching lookup row to each. Hot keys are detected by sampling, which affects only the
    partitioning, never the result.
    """

    def __init__(self, rows: DataFrame, join_keys: Sequence[str], broadcast: bool):
        self.rows = rows
        self.keys = list(join_keys)
        self.hot_keys = None if broadcast else self._find_hot_keys()

    def on(self, rows: DataFrame) -> "JoinSide":
        """Return a copy for ``rows`` that reuses the hot keys already detected."""
        join_side = copy.copy(self)
        join_side.rows = rows
        return join_side

    def join(
        self,
        table: DataFrame,
        how: str = "inner",
        match_nulls: bool = False,
        hashed: bool = False,
    ) -> DataFrame:
        """Join the rows to ``table``: ``inner``, ``left``, ``left_semi`` or ``left_anti``.

        For salted joins, ``hashed`` hints a shuffle hash join instead of sort-merge or broadcast.
        """
        if self.hot_keys is None:
            return _join(self.rows, F.broadcast(table), self.keys, how, match_nulls)
        # A retried task sees the same rows and partition ID, so this salt is deterministic.
        salt = pmod(spark_partition_id(), col("_salts"))
        all_salts = explode(sequence(lit(0), col("_salts") - 1))
        salted = (
            self._with_salt_count(self.rows).withColumn("_salt", salt).drop("_salts")
        )
        replicated = (
            self._with_salt_count(table).withColumn("_salt", all_salts).drop("_salts")
        )
        replicated = replicated.hint("shuffle_hash") if hashed else replicated
        return _join(salted, replicated, [*self.keys, "_salt"], how, match_nulls).drop(
            "_salt"
        )

    def _find_hot_keys(self) -> DataFrame:
        """Return up to ``MAX_HOT_KEYS`` keys with salt counts proportional to their frequency."""
        sample = self.rows.select(*self.keys).sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        counts = checkpoint(sample.groupBy(*self.keys).agg(count("*").alias("_rows")))
        share = col("_rows") / global_aggregate(counts, F.sum("_rows"))
        salt_counts = counts.select(
            *self.keys, ceil(share * MAX_HOT_KEYS).cast("int").alias("_salts")
        )
        return checkpoint(salt_counts.filter(col("_salts") > 1))

    def _with_salt_count(self, rows: DataFrame) -> DataFrame:
        joined = _join(
            rows, F.broadcast(self.hot_keys), self.keys, "left", match_nulls=True
        )
        return joined.fillna({"_salts": 1})


class Lookup:
    """A lookup table with one or a few rows per key, checkpointed and sized once for large joins.

    Uses a broadcast join if the table is small enough, and a salted shuffle join otherwise.
    With ``match_nulls``, join keys are compared using null-safe equality.
    """

    def __init__(
        self, table: DataFrame, join_keys: Sequence[str], match_nulls: bool = False
    ):
        self.table = checkpoint(table)
        self.keys = list(join_keys)
        self.match_nulls = match_nulls
        self.is_small = fits_broadcast(self.table)

    def attach(
        self, rows: DataFrame, how: str = "inner", skewed_like: DataFrame | None = None
    ) -> DataFrame:
        """Join ``rows`` to the lookup table, adding its non-key columns.

        If ``rows`` is expensive to read, pass ``skewed_like`` to sample that for hot keys instead.
        """
        join_side = JoinSide(
            rows if skewed_like is None else skewed_like, self.keys, self.is_small
        )
        return join_side.on(rows).join(self.table, how, self.match_nulls)

    def select_from(self, rows: DataFrame) -> DataFrame:
        """Semi-join ``rows`` to the table, with data skipping for files sorted by the first key."""
        return self.attach(rows.filter(self._scan_filter), "left_semi")

    @cached_property
    def _scan_filter(self) -> Column:
        """Pushdown predicate on the first join key: an IN list, or a range for many values."""
        key_col = col(self.keys[0])
        values = [
            row[0]
            for row in self.table.select(key_col).distinct().head(PUSHED_VALUES + 1)
        ]
        if len(values) > PUSHED_VALUES:
            bounds = self.table.agg(F.min(key_col), F.max(key_col)).first()
            return key_col.between(*bounds) | key_col.isNull()
        return (
            key_col.isin([value for value in values if value is not None])
            | key_col.isNull()
        )


def apply_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose keys occur in ``keys_df``, plus false positives, without shuffling ``rows``.

    This is a blocked Bloom filter with three bits per key in one word. Its size is capped, so
    beyond about ten million keys the false positive rate increases instead.
    """
    key_hash = xxhash64(*keys)
    word_index = shiftrightunsigned(key_hash, 64 - BLOOM_WORD_BITS).alias("_word")
    one = lit(1).cast("long")
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    first, second, third = (
        call_function("shiftleft", one, pos) for pos in bit_positions
    )
    mask = first.bitwiseOR(second).bitwiseOR(third)
    bloom = F.broadcast(keys_df.groupBy(word_index).agg(bit_or(mask).alias("_bits")))
    probed = rows.select("*", word_index).join(bloom, "_word")
    return probed.filter(col("_bits").bitwiseAND(mask) == mask).drop("_word", "_bits")


def _join(
    left: DataFrame, right: DataFrame, join_keys: list[str], how: str, match_nulls: bool
) -> DataFrame:
    if not match_nulls:
        return left.join(right, join_keys, how)
    aliases = {key: f"_right_{key}" for key in join_keys}
    join_condition = reduce(
        and_, (equal_null(key, alias) for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )
