"""Read and write the reference tables for a language."""

from dataclasses import dataclass, fields

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, trim

from farelex.sources.folders import Folder
from farelex.sources.tables import read_table, get_table_path
from farelex.sources.text_files import read_lines


def load_default_stop_words(spark: SparkSession) -> DataFrame:
    """Load the 181 default English stop words bundled with Spark."""
    words = lit(StopWordsRemover.loadDefaultStopWords("english"))
    return spark.range(1, numPartitions=1).select(explode(words).alias("word"))


def read_stop_list(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read one stop word per line from a text file, or return the defaults if ``path`` is None."""
    if path is None:
        return load_default_stop_words(spark)
    return (
        read_lines(spark, path).select(trim("line").alias("word")).filter("word != ''")
    )


@dataclass(frozen=True)
class WordLists:
    """Stop words, lemmas by part of speech, irregular forms, and suffix rules for regular forms."""

    stop_words: DataFrame
    lexicon: DataFrame
    irregular_forms: DataFrame
    suffix_rules: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "WordLists":
        """Read the table named after each field from ``data_dir``. Stop words default to English."""
        stop_table, *other_tables = (field.name for field in fields(cls))
        has_stop_list = Folder(spark, data_dir).exists(f"{stop_table}.parquet")
        stop_words = (
            read_table(spark, data_dir, stop_table)
            if has_stop_list
            else load_default_stop_words(spark)
        )
        return cls(
            stop_words, *(read_table(spark, data_dir, name) for name in other_tables)
        )

    def write(self, data_dir: str) -> None:
        """Write the four tables to ``data_dir``. They must not already exist."""
        for field in fields(self):
            getattr(self, field.name).write.parquet(
                get_table_path(data_dir, field.name)
            )
