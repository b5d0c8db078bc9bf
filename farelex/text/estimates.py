"""Approximate word statistics using sketches, with memory use independent of vocabulary size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    spark_partition_id,
)

from farelex.functions.amounts import Number, exact
from farelex.text.lexicon import Lemmatizer
from farelex.text.tokens import tokenize

# HyperLogLog sketches with 2**14 registers: at most 16 KB each, with a standard error of 0.8%.
SKETCH_BITS = 14

# A frequent-items sketch with m counters overestimates by at most COUNTER_ERROR * total / m.
COUNTER_ERROR = 3.5

# Number of intermediate groups that per-task sketches are merged into before the final merge.
MERGE_GROUPS = 256


def estimate_frequent_words(
    lines: DataFrame,
    lemmatizer: Lemmatizer,
    share: Number = "0.001",
    error: Number = "0.0002",
) -> DataFrame:
    """Find all words with a relative frequency of at least ``share`` using a Misra-Gries sketch.

    ``estimated_count`` never underestimates, and overestimates by at most ``error * total``.
    Words less than ``error`` below the threshold may therefore appear as false positives.
    """
    share, error = exact(share), exact(error)
    if not 0 < 2 * error < share:
        raise ValueError("The error must be above 0 and below half of the share")
    num_counters = math.ceil(COUNTER_ERROR / error)
    max_words = math.ceil(1 / (share - error))
    partial_sketches = (
        lemmatizer.annotate(tokenize(lines))
        .withColumn("merge_group", pmod(spark_partition_id(), lit(MERGE_GROUPS)))
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(word, {num_counters}) AS sketch"),
            count("*").alias("total"),
        )
    )
    # Combining zero sketches fails, so group by a constant to handle empty partitions and input.
    merged = partial_sketches.groupBy(F.col("total") > 0).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("total").alias("total"),
    )
    candidates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {max_words})) AS (word, estimated_count)",
        "total",
    )
    return candidates.filter(
        F.col("estimated_count") * share.denominator >= F.col("total") * share.numerator
    )


def estimate_vocabulary_sizes(lines: DataFrame, lemmatizer: Lemmatizer) -> DataFrame:
    """Estimate distinct token and word counts per work and for the corpus (null ``work_id``)."""
    sketch_cols = {"distinct_tokens": "token", "distinct_words": "word"}
    work_sketches = (
        lemmatizer.annotate(tokenize(lines))
        .groupBy("work_id")
        .agg(
            count("*").alias("tokens"),
            *(
                hll_sketch_agg(col, SKETCH_BITS).alias(name)
                for name, col in sketch_cols.items()
            ),
        )
    )
    return work_sketches.rollup("work_id").agg(
        F.sum("tokens").alias("tokens"),
        *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in sketch_cols),
    )
