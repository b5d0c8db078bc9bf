"""Detect the declared or inherited license of every file in a source tree.

License files, comment headers and lines with licensing keywords are matched against templates by
cosine similarity of sparse TF-IDF vectors, computed with a join on terms. A file that declares no
license inherits it from the nearest ancestor directory that has a license file.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    flatten,
    get,
    least,
    lit,
    log,
    lower,
    max_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from farelex.llm.columns import (
    PassthroughColumns,
    digest,
    let,
    null_to_empty,
    cast_null_columns,
)
from farelex.llm.license_templates import PROPRIETARY
from farelex.operators.checkpoints import checkpoint, checkpoint_as_table
from farelex.operators.lookup import Lookup

UNRECOGNISED = "NOASSERTION"
MIN_SIMILARITY = 0.6
RESULT_COLUMNS = ("license", "evidence", "similarity", "license_path")

_LICENSE_FILE_PATTERN = (
    r"(?i)\A(?:(?:un)?licen[cs]e|copying|copyright)(?:-[\w-]+(?:\.\d+)*)?"
    r"(?:\.(?:txt|md|rst|lesser|lib|mit|bsd|apache|gpl))?\z"
)
_LEGAL_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|copyright|rights reserved|warrant|public domain|commons|\bcc[0 -]"
)
_COMMENT_HEADER_PATTERN = r'(?s)\A(?:[\s\ufeff]*+(?:/\*.*?\*/|<!--.*?-->|""".*?"""|(?:#|//|--|;|%|<\?)[^\n]*+))*+'
_FIRST_PARAGRAPH_PATTERN = r"\A\s*+(?:[^\S\n]*+\S[^\n]*+\n?)*+"
_SENTENCE_END_PATTERN = r"(?<=[.!?])\s+(?=\p{Lu})"
_TOKEN_PATTERN = r"\p{L}++|\d++(?:\.\d++)*+"

# The opening of a license file is long enough to hold a short license. Passages are ordered:
# opening, full text, title, then sentences.
_OPENING_CHARS = 1_800
_WHOLE_TEXT, _FIRST_SENTENCE = 1, 3

# A text this similar to a template cannot also contain a second license.
_VERBATIM_THRESHOLD = 0.998


def scan_licenses(
    files: DataFrame, templates: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Add ``license``, ``evidence``, ``similarity`` and ``license_path`` to ``(repo, path, text)``.

    ``templates`` has one or more ``(license, text)`` rows per license. ``evidence`` is
    ``license_file`` or ``notice`` if the file itself matches a template, and otherwise
    ``inherited`` from the license file at ``license_path``. Multiple license files in a directory
    all apply, joined by ``AND``. A license file that matches no template yields ``NOASSERTION``
    and still overrides those in ancestor directories. If no license applies, all four columns are
    null.

    A license file is matched on its full text, then on its title, and only then on individual
    sentences, which may merely mention another license. A file that starts with a short license
    resolves to that license, even if licenses of bundled code are appended.

    Texts are scanned in full, and null text is treated as empty. A null ``repo`` is treated as a
    regular repository. A file without a path inherits nothing. If a file has multiple notices, the
    highest ``weight`` wins, with ties broken by license name. Duplicate rows are preserved, and
    empty input returns empty output. Other columns pass through unless replaced by a result column
    of the same name.
    """
    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    file_name = coalesce(try_element_at(path_parts, lit(-1)), lit(""))
    passthrough = PassthroughColumns(files, RESULT_COLUMNS)
    rows = cast_null_columns(files, repo="string").select(
        *passthrough.stowed,
        "repo",
        "path",
        regexp_extract(array_join(path_parts, "/"), r"(?s)\A(.*)/", 1).alias(
            "directory"
        ),
        file_name.rlike(_LICENSE_FILE_PATTERN).alias("is_license_file"),
        digest(null_to_empty("text")).alias("content"),
        null_to_empty("text").alias("text"),
    )
    is_candidate = col("is_license_file") | col("text").rlike(_LEGAL_KEYWORD_PATTERN)
    passages = when(is_candidate, _extract_passages(col("text")))
    index = checkpoint_as_table(
        rows.withColumn("passages", passages).drop("text", *passthrough.names)
    )
    declared = Lookup(
        _detect_declared_licenses(index, templates, min_similarity),
        ["content", "is_license_file"],
    )
    license_files = declared.attach(
        index.filter("is_license_file").drop("passages"), "left"
    )
    directory_keys = ["repo", "directory"]
    inherited = _resolve_inherited_licenses(
        index.select(*directory_keys).distinct(), license_files
    )

    own_license = struct(
        coalesce("license", lit(UNRECOGNISED)).alias("license"),
        when(col("is_license_file"), "license_file")
        .otherwise("notice")
        .alias("evidence"),
        "similarity",
        col("path").alias("license_path"),
    )
    has_own_license = col("is_license_file") | col("license").isNotNull()
    matched = declared.attach(rows.drop("text"), "left", skewed_like=index)
    joined = Lookup(inherited, directory_keys, match_nulls=True).attach(
        matched, "left", skewed_like=index
    )
    resolved = joined.withColumn(
        "found",
        when(has_own_license, own_license).otherwise(
            struct(*_inherited_license_columns())
        ),
    )
    return resolved.select(*passthrough.restored, "found.*")


def match_templates(passages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the ``license`` of the most similar template for each distinct ``(passage, text)``.

    Also returns the cosine ``similarity`` and ``weight``, the scalar projection of the passage
    vector onto the template vector. Terms are word unigrams and bigrams. IDF is based on how many
    licenses use a term, so a passage's score does not depend on which other passages are scanned.
    """
    distinct_templates = templates.select("license", "text").dropna().distinct()
    keyed_templates = distinct_templates.withColumn(
        "template", xxhash64("license", "text")
    )
    template_terms = checkpoint(
        _term_frequencies(keyed_templates, "template", "license")
    )
    n_licenses = template_terms.select("license").distinct().count()

    def idf(doc_freq: Column) -> Column:
        return 1 + log((1 + n_licenses) / (1 + doc_freq))

    term_idf = template_terms.groupBy("term").agg(
        idf(count_distinct("license")).alias("idf")
    )
    vocabulary = Lookup(term_idf, ["term"])

    def compute_tfidf(terms: DataFrame, key: str) -> DataFrame:
        # An out-of-vocabulary term penalizes a match as much as a very common term does.
        tfidf = col("tf") * coalesce("idf", lit(1.0))
        weighted = vocabulary.attach(terms, "left").withColumn("value", tfidf)
        squared_norm = F.sum(col("value") ** 2).over(Window.partitionBy(key))
        return weighted.withColumn("norm", sqrt(squared_norm))

    postings = compute_tfidf(template_terms, "template").select(
        "term", "template", "license", (col("value") / col("norm")).alias("unit")
    )
    passage_terms = _term_frequencies(passages, "passage")
    shared_terms = Lookup(postings, ["term"]).attach(
        compute_tfidf(passage_terms, "passage")
    )
    dot_product = F.sum(col("value") * col("unit"))
    scores = shared_terms.groupBy("passage", "template", "license").agg(
        F.round(dot_product / F.max("norm"), 9).alias("similarity"),
        F.round(dot_product, 9).alias("weight"),
    )
    best = F.min(struct(-col("similarity"), "license", "similarity", "weight")).alias(
        "best"
    )
    best_matches = scores.groupBy("passage").agg(best)
    return best_matches.select(
        "passage", "best.license", "best.similarity", "best.weight"
    )


def _extract_passages(text: Column) -> Column:
    """Extract license file blocks or a comment header, then sentences with legal keywords."""

    def filter_legal(passages: Column) -> Column:
        return F.filter(passages, lambda passage: passage.rlike(_LEGAL_KEYWORD_PATTERN))

    opening = substring(text, 1, _OPENING_CHARS)
    title = regexp_extract(text, _FIRST_PARAGRAPH_PATTERN, 0)
    header = array(regexp_extract(text, _COMMENT_HEADER_PATTERN, 0))
    license_file_blocks = when(col("is_license_file"), array(opening, text, title))
    blocks = license_file_blocks.otherwise(filter_legal(header))
    sentences = transform(
        filter_legal(split(text, "\n")), lambda line: split(line, _SENTENCE_END_PATTERN)
    )
    return concat(blocks, array_distinct(filter_legal(flatten(sentences))))


def _term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    def add_bigrams(tokens: Column) -> Column:
        space = lit(" ")
        bigrams = transform(
            tokens, lambda word, i: concat(word, space, get(tokens, i + 1))
        )
        return concat(tokens, array_compact(bigrams))

    terms = let(regexp_extract_all(lower("text"), lit(_TOKEN_PATTERN), 0), add_bigrams)
    exploded = texts.select(*keys, explode(terms).alias("term"))
    return exploded.groupBy(*keys, "term").agg((1 + log(count("*"))).alias("tf"))


def _detect_declared_licenses(
    index: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the declared license per content hash, scoring each distinct passage only once."""
    keys = ["content", "is_license_file"]
    passages = index.select(*keys, posexplode("passages").alias("place", "text"))
    passages = passages.withColumn("passage", digest(col("text")))
    scores = match_templates(
        passages.select("passage", "text").dropDuplicates(["passage"]), templates
    )
    matches = Lookup(scores.filter(col("similarity") >= min_similarity), ["passage"])
    # Any license file may start with "All rights reserved", so never treat that as its title.
    rank_by_position = col("is_license_file") & (col("license") != PROPRIETARY)
    is_verbatim = (col("place") == _WHOLE_TEXT) & (
        col("similarity") >= _VERBATIM_THRESHOLD
    )
    position = when(is_verbatim, -1).otherwise(col("place"))
    priority = least(when(rank_by_position, position), lit(_FIRST_SENTENCE))
    best = F.min(struct(priority, -col("weight"), "license", "similarity")).alias(
        "best"
    )
    best_matches = matches.attach(passages.drop("text")).groupBy(*keys).agg(best)
    return best_matches.select(*keys, "best.license", "best.similarity")


def _resolve_inherited_licenses(
    directories: DataFrame, license_files: DataFrame
) -> DataFrame:
    """Resolve each directory's license from its own license files or its nearest ancestor's."""
    license_names = sort_array(collect_set(coalesce("license", lit(UNRECOGNISED))))
    licensed_dirs = license_files.groupBy(
        "repo", col("directory").alias("ancestor")
    ).agg(
        array_join(license_names, " AND ").alias("above_license"),
        lit("inherited").alias("above_evidence"),
        F.min("similarity").alias("above_similarity"),
        F.min("path").alias("above_license_path"),
    )
    path_parts = array_remove(split("directory", "/"), "")
    depths = explode(sequence(lit(0), array_size(path_parts)))
    ancestors = directories.withColumn("depth", depths).withColumn(
        "ancestor", array_join(F.slice(path_parts, 1, col("depth")), "/")
    )
    licensed_ancestors = Lookup(
        licensed_dirs, ["repo", "ancestor"], match_nulls=True
    ).attach(ancestors)
    nearest = max_by(struct(*(f"above_{name}" for name in RESULT_COLUMNS)), "depth")
    resolved = licensed_ancestors.groupBy("repo", "directory").agg(
        nearest.alias("nearest")
    )
    return resolved.select("repo", "directory", "nearest.*")


def _inherited_license_columns() -> list[Column]:
    return [col(f"above_{name}").alias(name) for name in RESULT_COLUMNS]
