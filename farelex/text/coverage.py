"""Lexicon coverage metrics for a corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit, min_by

from farelex.functions.amounts import sum_or_zero
from farelex.functions.text import normalize
from farelex.sources.word_lists import WordLists
from farelex.text.lexicon import Lemmatizer, build_lemma_forms
from farelex.text.tokens import count_tokens, tokenize


def find_unknown_words(lines: DataFrame, lemmatizer: Lemmatizer) -> DataFrame:
    """Return out-of-vocabulary tokens with their count, number of works and first occurrence.

    ``missed_stop_word`` flags tokens that failed to match a stop word only because the stop list
    entry contains punctuation or uppercase letters, which tokens never do.
    """
    unknown = lemmatizer.annotate(tokenize(lines)).filter(isnull("sense_type"))
    per_work_stats = unknown.groupBy("token", "work_id").agg(
        count("*").alias("count"), F.min("line_no").alias("line_no")
    )
    tokens = per_work_stats.groupBy("token").agg(
        F.sum("count").alias("count"),
        count("*").alias("works"),
        F.min("work_id").alias("first_work_id"),
        min_by("line_no", "work_id").alias("first_line_no"),
    )
    stop_tokens = lemmatizer.stop_words.select(
        normalize("word").alias("token"), lit(True).alias("missed_stop_word")
    )
    return tokens.join(stop_tokens.distinct(), "token", "left").fillna(
        {"missed_stop_word": False}
    )


def compute_lexicon_usage(lines: DataFrame, word_lists: WordLists) -> DataFrame:
    """Count the possible ``forms``, forms used and total occurrences of each lexicon entry.

    Each token, including stop words, counts toward every entry that it can be a form of. An entry
    with zero ``occurrences`` can therefore be dropped without making any token unknown.
    """
    counts = count_tokens(lines).withColumnRenamed("token", "form")
    return (
        build_lemma_forms(word_lists)
        .join(counts, "form", "left")
        .groupBy("lemma", "pos")
        .agg(
            count("*").alias("forms"),
            count("count").alias("forms_used"),
            sum_or_zero("count").alias("occurrences"),
        )
    )
