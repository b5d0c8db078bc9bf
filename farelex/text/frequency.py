"""Corpus-level word frequencies.

Tokens are aggregated before the lexicon join, so there is one lookup per distinct token rather
than per occurrence. Map-side aggregation before the shuffle avoids skew from the most frequent
words.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from farelex.operators.ranking import (
    add_rank_and_cumulative_share,
    get_top_k,
    get_top_k_per_group,
)
from farelex.text.lexicon import Lemmatizer
from farelex.text.tokens import count_tokens, tokenize


def build_vocabulary(lines: DataFrame, lemmatizer: Lemmatizer) -> DataFrame:
    """Return distinct tokens with their ``count``, lemmas and category, excluding stop words."""
    return lemmatizer.annotate_vocabulary(count_tokens(lines))


def tag_tokens(lines: DataFrame, lemmatizer: Lemmatizer) -> DataFrame:
    """Tag tokens with ``word`` and ``category``. Dropped stop words leave gaps in ``token_no``."""
    tokens = tokenize(lines)
    other_cols = [name for name in tokens.columns if name != "token"]
    return lemmatizer.annotate(tokens).select(*other_cols, "word", "category")


def compute_word_frequencies(lines: DataFrame, lemmatizer: Lemmatizer) -> DataFrame:
    """Compute the ``count`` and number of distinct ``forms`` of each ``word``."""
    grouped = build_vocabulary(lines, lemmatizer).groupBy("word")
    return grouped.agg(F.sum("count").alias("count"), count("*").alias("forms"))


def compute_tagged_frequencies(lines: DataFrame, lemmatizer: Lemmatizer) -> DataFrame:
    """Compute the ``count`` of each ``word``, broken down by the ``category`` of its forms."""
    grouped = build_vocabulary(lines, lemmatizer).groupBy("word", "category")
    return grouped.agg(F.sum("count").alias("count"))


def rank_words(lines: DataFrame, lemmatizer: Lemmatizer) -> DataFrame:
    """Return all words with their frequency ``rank`` and cumulative share of the text."""
    frequencies = compute_word_frequencies(lines, lemmatizer)
    return add_rank_and_cumulative_share(
        frequencies, [desc("count"), "word"], weight="count"
    )


def top_words(lines: DataFrame, lemmatizer: Lemmatizer, n: int) -> DataFrame:
    """Return the ``n`` most frequent words, in rank order."""
    return get_top_k(
        compute_word_frequencies(lines, lemmatizer).drop("forms"),
        n,
        [desc("count"), "word"],
    )


def top_tagged_words(lines: DataFrame, lemmatizer: Lemmatizer, n: int) -> DataFrame:
    """Return the ``n`` most frequent ``(word, category)`` pairs, in rank order."""
    return get_top_k(
        compute_tagged_frequencies(lines, lemmatizer),
        n,
        [desc("count"), "word", "category"],
    )


def get_top_words_per_category(
    lines: DataFrame, lemmatizer: Lemmatizer, n: int
) -> DataFrame:
    """Return the ``n`` most frequent words per category (noun, verb, adjective and adverb)."""
    counts = compute_tagged_frequencies(lines, lemmatizer).select(
        "category", "word", "count"
    )
    return get_top_k_per_group(counts, n, [desc("count"), "word"], within=["category"])
