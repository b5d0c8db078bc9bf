"""Word frequency jobs that find the most frequent lemmas in plain text files."""

from pyspark.sql import DataFrame, SparkSession

from farelex.operators.ranking import validate_row_count
from farelex.sources.text_files import read_lines
from farelex.sources.word_lists import WordLists
from farelex.text.frequency import top_tagged_words, top_words
from farelex.text.lexicon import Lemmatizer


def top_words_in_files(
    spark: SparkSession, text_path: str, lists: WordLists, n: int
) -> DataFrame:
    """Return the ``n`` most frequent lemmas in a UTF-8 text file or directory, in rank order."""
    n = validate_row_count("n", n)
    return top_words(read_lines(spark, text_path), Lemmatizer.of(lists), n)


def top_tagged_words_in_files(
    spark: SparkSession, text_path: str, lists: WordLists, n: int
) -> DataFrame:
    """Return the ``n`` most frequent (lemma, category) pairs in a file or directory, in rank order."""
    n = validate_row_count("n", n)
    return top_tagged_words(read_lines(spark, text_path), Lemmatizer.of(lists), n)
