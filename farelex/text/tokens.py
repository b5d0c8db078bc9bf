"""Tokenization, token counts and stop word filtering."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode

from farelex.functions.text import PUNCTUATION, tokens_of
from farelex.operators.lookup import Lookup


def tokenize(lines: DataFrame, punctuation: str = PUNCTUATION) -> DataFrame:
    """Explode ``line`` into one row per ``token``, with a 1-based ``token_no``."""
    other_cols = [name for name in lines.columns if name != "line"]
    tokens = posexplode(tokens_of("line", punctuation)).alias("token_no", "token")
    return lines.select(*other_cols, tokens).withColumn("token_no", col("token_no") + 1)


def count_tokens(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Return the ``count`` of each ``token``, optionally grouped by ``group_cols``."""
    return tokenize(lines).groupBy(*group_cols, "token").count()


def remove_stop_words(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop rows whose ``token`` exactly matches a ``word`` in the stop list."""
    stop_list = Lookup(
        stop_words.select(col("word").alias("token")).distinct(), ["token"]
    )
    return stop_list.attach(tokens, "left_anti").select(*tokens.columns)


def flag_stop_words(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return each distinct ``token`` with its ``count`` and an ``is_stop_word`` flag."""
    stop_list = stop_words.select(
        col("word").alias("token"), lit(True).alias("is_stop_word")
    )
    flagged = count_tokens(lines).join(stop_list.distinct(), "token", "left")
    return flagged.fillna({"is_stop_word": False})
