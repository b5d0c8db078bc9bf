"""Queries for inspecting each corpus preprocessing step, from raw text to lemmas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, explode, posexplode

from farelex.functions import text
from farelex.operators.ranking import get_top_k
from farelex.plans import inputs
from farelex.sources.tables import read_table
from farelex.sources.text_files import deduplicate_uploads, split_lines
from farelex.text import frequency, tokens
from farelex.text.lexicon import lemmatize_as

TOP_N = 100

STRIP_PUNCTUATION_TEMPLATE = "translate({text}, '\"'',.:;{{}}[]?!$%&', '')"

# DuckDB lowercases one character at a time, so handle Unicode's two special casing rules first.
LOWERCASE_TEMPLATE = r"""lower(regexp_replace(
    replace({text}, 'İ', 'i' || chr(775)), '(\pL\pM*)Σ(\pM*(?:$|[^\pL\pM]))', '\1ς\2', 'g'))"""

NORMALIZED_LINE_SQL = LOWERCASE_TEMPLATE.format(
    text=STRIP_PUNCTUATION_TEMPLATE.format(text="line")
)
LINE_TOKENS_SQL = rf"regexp_extract_all({NORMALIZED_LINE_SQL}, '[^ \r\n]+')"

LEMMA_FORMS_SQL = """
SELECT form, pos, lemma, sense_type, min(priority) AS priority
FROM (
    SELECT lemma AS form, pos, lemma, sense_type, 0 AS priority FROM lexicon
    UNION ALL
    SELECT form, pos, lemma, sense_type, 1 FROM lexicon JOIN irregular_forms USING (lemma, pos)
    UNION ALL
    FROM (
        SELECT left(lemma, length(lemma) - length(replacement)) || suffix AS form, pos, lemma,
            sense_type, rule_order
        FROM lexicon JOIN suffix_rules USING (pos) WHERE ends_with(lemma, replacement))
    ANTI JOIN irregular_forms USING (form, pos))
GROUP BY ALL
"""

CHOSEN_LEMMAS_SQL = f"""
SELECT form, pos, first(lemma ORDER BY length(lemma), priority, lemma) AS lemma
FROM ({LEMMA_FORMS_SQL}) GROUP BY ALL
"""

# Adds lemmas and categories and drops stop words. Needs a ``found`` relation with a ``token`` column.
ANNOTATED_SQL = f"""
SELECT found.*, coalesce(noun.lemma, token) AS noun_lemma,
    coalesce(verb.lemma, noun.lemma, token) AS word, sense_type,
    CASE sense_type WHEN 'v' THEN 'verb' WHEN 'a' THEN 'adjective' WHEN 'r' THEN 'adverb'
        ELSE 'noun' END AS category
FROM found
LEFT JOIN ({CHOSEN_LEMMAS_SQL}) noun ON noun.pos = 'n' AND noun.form = token
LEFT JOIN ({CHOSEN_LEMMAS_SQL}) verb ON verb.pos = 'v' AND verb.form = coalesce(noun.lemma, token)
LEFT JOIN (
    SELECT form, first(sense_type ORDER BY strpos('nvar', pos), priority, lemma) AS sense_type
    FROM ({LEMMA_FORMS_SQL}) GROUP BY ALL) sense ON sense.form = token
WHERE token NOT IN (SELECT word FROM stop_words)
"""


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate uploads and split them into numbered lines on LF, CR or CRLF."""
    return split_lines(
        deduplicate_uploads(inputs.uploads(spark, data_dir).drop("uploaded_at"))
    )


UPLOADED_LINES_SQL = r"""
SELECT upload_id, work_id, line_no, line
FROM (
    SELECT *, generate_subscripts(pieces, 1) AS line_no, unnest(pieces) AS line
    FROM (
        SELECT upload_id, work_id,
            regexp_split_to_array(regexp_replace(raw_text, '^\x{FEFF}', ''), '\r\n|\r|\n') AS pieces
        FROM (SELECT DISTINCT * FROM text_uploads)))
WHERE line <> '' OR line_no < len(pieces)
"""


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip punctuation from each line."""
    return inputs.load_lines(spark, data_dir).withColumn(
        "line", text.strip_punctuation("line")
    )


UNPUNCTUATED_LINES_SQL = f"""
SELECT work_id, line_no, {STRIP_PUNCTUATION_TEMPLATE.format(text="line")} AS line FROM text_lines
"""


def lowercase_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip punctuation from each line and convert it to lowercase."""
    return inputs.load_lines(spark, data_dir).withColumn("line", text.normalize("line"))


LOWERED_LINES_SQL = (
    f"SELECT work_id, line_no, {NORMALIZED_LINE_SQL} AS line FROM text_lines"
)


def split_on_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw line on spaces into zero-indexed tokens, keeping empty strings."""
    raw_tokens = posexplode(text.split_on_space("line")).alias("piece_no", "piece")
    return inputs.load_lines(spark, data_dir).select("work_id", "line_no", raw_tokens)


LINE_PIECES_SQL = r"""
SELECT work_id, line_no, (generate_subscripts(pieces, 1) - 1)::INT AS piece_no,
    unnest(pieces) AS piece
FROM (SELECT *, regexp_split_to_array(line, '[ \r\n]') AS pieces FROM text_lines)
"""


def drop_empty_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty tokens of each raw line. A standalone tab counts as non-empty."""
    raw_tokens = explode(text.drop_empty(text.split_on_space("line"))).alias("piece")
    return inputs.load_lines(spark, data_dir).select("work_id", "line_no", raw_tokens)


FILLED_PIECES_SQL = (
    f"SELECT work_id, line_no, piece FROM ({LINE_PIECES_SQL}) WHERE piece <> ''"
)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the corpus into one row per token, including stop words."""
    return tokens.tokenize(inputs.load_lines(spark, data_dir))


TOKENS_SQL = f"""
SELECT work_id, line_no, generate_subscripts(tokens, 1)::INT AS token_no, unnest(tokens) AS token
FROM (SELECT work_id, line_no, {LINE_TOKENS_SQL} AS tokens FROM text_lines)
"""
WORDS_SQL = f"WITH found AS ({TOKENS_SQL}) {ANNOTATED_SQL}"


def top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent tokens before lemmatization, as stop word candidates."""
    counts = tokens.count_tokens(inputs.load_lines(spark, data_dir))
    return get_top_k(counts, TOP_N, [desc("count"), "token"])


TOP_TOKENS_SQL = f"""
SELECT token, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, token) AS rank
FROM ({TOKENS_SQL}) GROUP BY token QUALIFY rank <= {TOP_N}
"""


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the corpus and remove stop words."""
    stop_words = read_table(spark, data_dir, "stop_words")
    return tokens.remove_stop_words(tokenize(spark, data_dir), stop_words)


CONTENT_TOKENS_SQL = f"""
SELECT * FROM ({TOKENS_SQL}) WHERE token NOT IN (SELECT word FROM stop_words)
"""


def lemmatize_nouns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tokens with only noun lemmatization applied."""
    return lemmatize_as(
        tokenize(spark, data_dir), inputs.lemmatizer(spark, data_dir).forms, "n"
    )


def lemmatize_verbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tokens with only verb lemmatization applied."""
    return lemmatize_as(
        tokenize(spark, data_dir), inputs.lemmatizer(spark, data_dir).forms, "v"
    )


TOKEN_LEMMAS_SQL = f"""
SELECT work_id, line_no, token_no, coalesce(lemma, token) AS token
FROM ({TOKENS_SQL}) LEFT JOIN ({CHOSEN_LEMMAS_SQL}) ON form = token
"""
NOUN_LEMMAS_SQL = f"{TOKEN_LEMMAS_SQL} AND pos = 'n'"
VERB_LEMMAS_SQL = f"{TOKEN_LEMMAS_SQL} AND pos = 'v'"


def normalize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lemma of each token, excluding stop words."""
    return frequency.tag_tokens(*inputs.load_corpus(spark, data_dir)).drop("category")


TOKEN_WORDS_SQL = f"SELECT work_id, line_no, token_no, word FROM ({WORDS_SQL})"
