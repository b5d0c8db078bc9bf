"""Predefined corpus queries over a data directory, each a function of ``(spark, data_dir)``.

Where a result can be specified exactly, a ``..._SQL`` constant next to the query provides the
equivalent DuckDB SQL, over views named after the tables.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string, lit

from farelex.llm import embeddings, mixing, packing, quality, sharding, simhash, urls
from farelex.llm.columns import constant_table, null_to_empty
from farelex.sources.tables import get_table_path

NUM_SHARDS = 8
TOKENIZER_NAME = "word_bpe_49k.json"

# Weights at the start and end of training, averaging 5, 2 and 1. Low-weight sources ramp up.
CURRICULUM = ((6.0, 4.0), (1.5, 2.5), (0.5, 1.5))
MIX_VOLUME = 1.5
MAX_EPOCHS = 2

URL_RULES = (
    ("net", "/", urls.BLOCK),
    ("example.net", "/en/", urls.ALLOW),
    ("example.com", "/de/", urls.BLOCK),
    ("org", "/fr/", urls.ALLOW),
)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table without enforcing a schema."""
    return spark.read.parquet(get_table_path(data_dir, name))


def get_tokenizer_path(directory: str | None = None) -> str:
    """Return the path of the standard tokenizer in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def build_standard_mix(docs: DataFrame, keep_unused: bool = False) -> DataFrame:
    """Mix the documents using the standard curriculum."""
    schedules = mixing.assign_round_robin_schedules(docs, CURRICULUM)
    return mixing.mix_sources(
        docs, schedules, MIX_VOLUME, MAX_EPOCHS, keep_unused=keep_unused
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and ``kept``."""
    report = (
        quality.N_WORDS,
        quality.WORD_CHARS,
        quality.N_SYMBOLS,
        quality.N_DUP_LINES,
        quality.N_REPEAT_WORDS,
    )
    evaluated = quality.evaluate_quality(
        read(spark, data_dir, "documents"), report=report
    )
    too_short = quality.TOO_SHORT.rejects(col("n_words"))
    repetitive = quality.REPEATED_PHRASES.rejects(col("n_repeat_words"), col("n_words"))
    base_failed = (too_short | repetitive).alias("base_failed")
    return evaluated.select(
        "doc_id", *(metric.name for metric in report), base_failed, "kept"
    )


QUALITY_VERDICTS_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]'))
            AS lines
    FROM (SELECT doc_id, text FROM documents)),
tokens AS (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
phrases AS (
    SELECT doc, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM tokens WINDOW w AS (PARTITION BY doc ORDER BY place)),
repeats AS (
    FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc, phrase) > 1),
covered AS (
    SELECT doc, count(DISTINCT place + step) AS repeated FROM repeats, range(3) steps(step)
    GROUP BY doc)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND 2 * n_dup_lines <= len(lines) AND 10 * n_symbols <= n_words
        AND word_chars BETWEEN 3 * n_words AND 10 * n_words
        AND 10 * len([w FOR w IN words IF regexp_matches(w, '\pL')]) >= 8 * n_words
        AND 10 * len([l FOR l IN lines IF regexp_matches(l, '^\s*[-*•]\s')]) <= 9 * len(lines)
        AND 10 * len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)\s*$')]) <= 3 * len(lines)
        AS kept
FROM docs LEFT JOIN covered USING (doc)
"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the first document in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and checksum of each document piece in the training sequences."""
    sequences = packing.pack_sequences(
        read(spark, data_dir, "documents"), get_tokenizer_path()
    )
    return packing.sequence_pieces(sequences).drop("token_ids")


def shard_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum.

    Shards are balanced by ``bytes``. Assignments are not guaranteed to be stable when a shard is
    added, so ``grown_shard`` is null.
    """
    text = null_to_empty("text")
    return sharding.assign_shards(
        read(spark, data_dir, "documents"), NUM_SHARDS
    ).select(
        "doc_id",
        sharding.stored_size(text).alias("size"),
        crc32(text.cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, and the matching rule."""
    rules = constant_table(spark, URL_RULES, ["host", "path", "verdict"])
    evaluated = urls.apply_url_rules(read(spark, data_dir, "pages"), rules)
    return evaluated.select("page_id", *urls.RESULT_COLUMNS)


URL_VERDICTS_SQL = f"""
WITH rules(domain, prefix, ruling) AS (VALUES {", ".join(map(str, URL_RULES))}),
located AS MATERIALIZED (
    SELECT row_number() OVER () AS page, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(ruling, 'allow') AS verdict
FROM located LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page ORDER BY length(rule) DESC) = 1
"""


def mixed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to the standard mix, and its first position."""
    samples = build_standard_mix(read(spark, data_dir, "documents"), keep_unused=True)
    sampled_words = (col("size") * col("copies")).alias("taken")
    first_samples = samples.filter("epoch = 0 OR epoch IS NULL")
    return first_samples.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "position"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group, and whether deduplication keeps it."""
    return embeddings.find_near_duplicate_vectors(read(spark, data_dir, "embeddings"))
