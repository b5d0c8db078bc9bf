"""Corpus queries: word frequencies, per-work statistics, collocations and word families."""

from pyspark.sql import DataFrame, SparkSession

from farelex.plans import inputs
from farelex.plans.text_steps import (
    LEMMA_FORMS_SQL,
    LOWERCASE_TEMPLATE,
    TOKENS_SQL,
    TOP_N,
    STRIP_PUNCTUATION_TEMPLATE,
    WORDS_SQL,
)
from farelex.sources import word_lists
from farelex.sources.tables import read_table
from farelex.sources.word_lists import WordLists
from farelex.text import (
    coverage,
    estimates,
    families,
    frequency,
    likeness,
    neighbours,
    works,
)
from farelex.text.tokens import flag_stop_words


def lemmatize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct token with its noun lemma, that lemma's verb lemma, and its count."""
    vocabulary = frequency.build_vocabulary(*inputs.load_corpus(spark, data_dir))
    return vocabulary.select("token", "noun_lemma", "word", "count")


LEMMATIZED_WORDS_SQL = f"""
SELECT token, noun_lemma, word, count(*) AS count FROM ({WORDS_SQL}) GROUP BY ALL
"""


def categorize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct token with its count and the category of its first sense."""
    vocabulary = frequency.build_vocabulary(*inputs.load_corpus(spark, data_dir))
    return vocabulary.select("token", "sense_type", "category", "count")


CATEGORIZED_WORDS_SQL = f"""
SELECT token, sense_type, category, count(*) AS count FROM ({WORDS_SQL}) GROUP BY ALL
"""


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full lemma frequency table with ranks and cumulative shares."""
    return frequency.rank_words(*inputs.load_corpus(spark, data_dir))


WORD_COUNTS_SQL = f"""
SELECT *, row_number() OVER best_first AS rank,
    sum(count) OVER best_first / sum(count) OVER () AS cumulative_share
FROM (SELECT word, count(*) AS count, count(DISTINCT token) AS forms
    FROM ({WORDS_SQL}) GROUP BY ALL)
WINDOW best_first AS (ORDER BY count DESC, word)
"""


def top_corpus_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent lemmas, reading the ``text_lines`` table, not text files."""
    return frequency.top_words(*inputs.load_corpus(spark, data_dir), TOP_N)


TOP_WORDS_SQL = (
    f"SELECT word, count, rank FROM ({WORD_COUNTS_SQL}) WHERE rank <= {TOP_N}"
)


def top_tagged_corpus_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent (lemma, category) pairs in the ``text_lines`` table."""
    return frequency.top_tagged_words(*inputs.load_corpus(spark, data_dir), TOP_N)


TAGGED_COUNTS_SQL = (
    f"SELECT word, category, count(*) AS count FROM ({WORDS_SQL}) GROUP BY ALL"
)
TOP_TAGGED_WORDS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY count DESC, word, category) AS rank
FROM ({TAGGED_COUNTS_SQL}) QUALIFY rank <= {TOP_N}
"""


def top_words_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent lemmas per category: noun, verb, adjective and adverb."""
    return frequency.get_top_words_per_category(
        *inputs.load_corpus(spark, data_dir), TOP_N
    )


TOP_WORDS_PER_CATEGORY_SQL = f"""
SELECT category, word, count,
    row_number() OVER (PARTITION BY category ORDER BY count DESC, word) AS rank
FROM ({TAGGED_COUNTS_SQL}) QUALIFY rank <= {TOP_N}
"""


def english_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the documents and flag the tokens that are in the default stop word list."""
    documents = read_table(spark, data_dir, "documents").selectExpr("text AS line")
    return flag_stop_words(documents, word_lists.load_default_stop_words(spark))


def unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens missing from the lexicon, to help maintain the word lists."""
    return coverage.find_unknown_words(*inputs.load_corpus(spark, data_dir))


UNKNOWN_WORDS_SQL = f"""
SELECT token, count(*) AS count, count(DISTINCT work_id) AS works, min(work_id) AS first_work_id,
    first(line_no ORDER BY work_id, line_no) AS first_line_no,
    token IN (SELECT {LOWERCASE_TEMPLATE.format(text=STRIP_PUNCTUATION_TEMPLATE.format(text="word"))} FROM stop_words)
        AS missed_stop_word
FROM ({WORDS_SQL}) WHERE sense_type IS NULL GROUP BY token
"""


def lexicon_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct forms and total occurrences of each lexicon entry in the corpus."""
    return coverage.compute_lexicon_usage(
        inputs.load_lines(spark, data_dir), WordLists.read(spark, data_dir)
    )


LEXICON_USAGE_SQL = f"""
SELECT lemma, pos, count(DISTINCT form) AS forms, count(DISTINCT token) AS forms_used,
    count(token) AS occurrences
FROM ({LEMMA_FORMS_SQL}) LEFT JOIN ({TOKENS_SQL}) ON token = form GROUP BY ALL
"""


def work_vocabulary_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each work's length, stop word count, vocabulary size and category distribution."""
    return works.work_vocabulary_profile(*inputs.load_corpus(spark, data_dir))


WORK_VOCABULARY_PROFILE_SQL = f"""
SELECT work_id, line_count, coalesce(tokens, 0) AS tokens,
    coalesce(tokens, 0) - count(word) AS stop_tokens, count(DISTINCT token) AS distinct_tokens,
    count(DISTINCT word) AS distinct_words, count(*) FILTER (in_work = 1) AS single_words,
    count(*) FILTER (category = 'noun') AS nouns, count(*) FILTER (category = 'verb') AS verbs,
    count(*) FILTER (category = 'adjective') AS adjectives,
    count(*) FILTER (category = 'adverb') AS adverbs
FROM (SELECT work_id, count(*) AS line_count FROM text_lines GROUP BY ALL)
LEFT JOIN (SELECT work_id, count(*) AS tokens FROM ({TOKENS_SQL}) GROUP BY ALL) USING (work_id)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY work_id, word) AS in_work FROM ({WORDS_SQL}))
    USING (work_id)
GROUP BY work_id, line_count, tokens
"""


def distinctive_words_per_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten lemmas of each work by TF-IDF score."""
    return works.distinctive_words_per_work(*inputs.load_corpus(spark, data_dir))


DISTINCTIVE_WORDS_PER_WORK_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY work_id ORDER BY round(score, 9) DESC, word) AS rank
FROM (
    SELECT *, count(*) OVER (PARTITION BY word) AS works,
        count * ln(count(DISTINCT work_id) OVER () / count(*) OVER (PARTITION BY word)) AS score
    FROM (SELECT work_id, word, count(*) AS count FROM ({WORDS_SQL}) GROUP BY ALL))
QUALIFY rank <= 10
"""


def similar_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar other works for each work, based on distinctive lemmas."""
    return likeness.similar_works(*inputs.load_corpus(spark, data_dir))


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bigrams that occur at least three times, with their lift."""
    return neighbours.word_collocations(*inputs.load_corpus(spark, data_dir))


CONSECUTIVE_WORDS_SQL = f"""
SELECT word AS first_word, lead(word) OVER in_line AS second_word,
    lead(token_no) OVER in_line - token_no AS step
FROM ({WORDS_SQL}) WINDOW in_line AS (PARTITION BY work_id, line_no ORDER BY token_no)
"""
WORD_COLLOCATIONS_SQL = f"""
SELECT *, count * sum(count) OVER ()
    / (sum(count) OVER (PARTITION BY first_word) * sum(count) OVER (PARTITION BY second_word))
    AS lift
FROM (SELECT first_word, second_word, count(*) AS count
    FROM ({CONSECUTIVE_WORDS_SQL}) WHERE step = 1 GROUP BY ALL)
QUALIFY count >= 3
"""


def keyword_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score lemmas by their centrality in the word co-occurrence graph (TextRank)."""
    return neighbours.keyword_rank(*inputs.load_corpus(spark, data_dir))


KEYWORD_RANK_SQL = f"""
WITH RECURSIVE meetings AS (FROM ({CONSECUTIVE_WORDS_SQL}) WHERE first_word <> second_word),
links AS MATERIALIZED (
    SELECT first_word AS word, second_word AS neighbour FROM meetings
    UNION ALL SELECT second_word, first_word FROM meetings),
scores AS (
    SELECT word, count(*) AS strength, 1::DOUBLE AS score, 0 AS step FROM links GROUP BY word
    UNION ALL
    SELECT links.word, count(*), 0.15 + 0.85 * fsum(score / strength), step + 1
    FROM links JOIN scores ON scores.word = neighbour WHERE step < 20 GROUP BY links.word, step)
SELECT word, strength, score FROM scores WHERE step = 20
"""


def word_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the corpus tokens into families: connected components linked by shared lemmas."""
    return families.assign_word_families(*inputs.load_corpus(spark, data_dir))


WORD_FAMILIES_SQL = f"""
WITH RECURSIVE counted AS MATERIALIZED (
    SELECT token, count(*) AS count FROM ({WORDS_SQL}) GROUP BY ALL),
senses AS MATERIALIZED (SELECT token, lemma FROM counted JOIN ({LEMMA_FORMS_SQL}) ON form = token),
reachable AS (
    SELECT token, token AS member FROM counted
    UNION
    SELECT reachable.token, sibling.token
    FROM reachable JOIN senses own ON own.token = member JOIN senses sibling USING (lemma))
SELECT token, family, count(*) OVER kin AS family_tokens,
    (sum(count) OVER kin)::BIGINT AS family_count
FROM counted JOIN (SELECT token, min(member) AS family FROM reachable GROUP BY ALL) USING (token)
WINDOW kin AS (PARTITION BY family)
"""


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lemmas with a relative frequency of at least 0.1%, with approximate counts."""
    return estimates.estimate_frequent_words(*inputs.load_corpus(spark, data_dir))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vocabulary size per work and for the corpus, before and after lemmatization."""
    return estimates.estimate_vocabulary_sizes(*inputs.load_corpus(spark, data_dir))
