"""Build English word lists from a user-supplied WordNet database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, split, trim

from farelex.operators.frames import union_all
from farelex.sources.tables import SCHEMAS
from farelex.sources.text_files import read_lines
from farelex.sources.word_lists import WordLists, read_stop_list

# Maps each part-of-speech tag to the label used in WordNet file names.
FILE_NAMES = {"n": "noun", "v": "verb", "a": "adj", "r": "adv"}

# Regular English inflection rules as (suffix, replacement) pairs, in priority order.
ENGLISH_SUFFIXES = {
    "n": [
        ("s", ""),
        ("ses", "s"),
        ("ves", "f"),
        ("xes", "x"),
        ("zes", "z"),
        ("ches", "ch"),
        ("shes", "sh"),
        ("men", "man"),
        ("ies", "y"),
    ],
    "v": [
        ("s", ""),
        ("ies", "y"),
        ("es", "e"),
        ("es", ""),
        ("ed", "e"),
        ("ed", ""),
        ("ing", "e"),
        ("ing", ""),
    ],
    "a": [("er", ""), ("est", ""), ("er", "e"), ("est", "e")],
}


def read_wordnet(
    spark: SparkSession, folder: str, stop_list_path: str | None = None
) -> WordLists:
    """Read word lists from a WordNet directory and an optional custom stop list file.

    The directory must contain ``index.noun`` and ``noun.exc``, their equivalents for the other
    parts of speech, and ``data.adj``, which identifies satellite adjectives.
    """
    rules = [
        (pos, order, *rule)
        for pos, suffixes in ENGLISH_SUFFIXES.items()
        for order, rule in enumerate(suffixes, 1)
    ]
    return WordLists(
        stop_words=read_stop_list(spark, stop_list_path),
        lexicon=_read_lexicon(spark, folder),
        irregular_forms=_read_pos_files(spark, folder, "{}.exc").selectExpr(
            "fields[0] AS form",
            "pos",
            "explode(slice(fields, 2, size(fields))) AS lemma",
        ),
        suffix_rules=spark.createDataFrame(rules, SCHEMAS["suffix_rules"]),
    )


def _read_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the index files: the lemma is the first field, the sense count third, senses last."""
    entries = _read_pos_files(spark, folder, "index.{}").selectExpr(
        "fields[0] AS lemma", "pos", "element_at(fields, -int(fields[2])) AS sense"
    )
    adjectives = _read_records(spark, f"{folder}/data.adj").selectExpr(
        "'a' AS pos", "fields[0] AS sense", "fields[2] AS sense_type"
    )
    joined = entries.join(adjectives, ["pos", "sense"], "left")
    return joined.select(
        "lemma", "pos", coalesce("sense_type", "pos").alias("sense_type")
    )


def _read_pos_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    return union_all(
        _read_records(spark, f"{folder}/{pattern.format(name)}").withColumn(
            "pos", lit(pos)
        )
        for pos, name in FILE_NAMES.items()
    )


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    """Split each line into a ``fields`` array, skipping the indented licence header."""
    lines = read_lines(spark, path).filter(col("line").rlike(r"^\S"))
    return lines.select(split(trim("line"), " +").alias("fields"))
