"""Column expressions that split text into lines, tokens and adjacent pairs."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collate,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    when,
)
from pyspark.sql.types import StringType

# Characters stripped from text. Hyphens, parentheses and digits are part of a token.
PUNCTUATION = "\"',.:;{}[]?!$%&"

# Part of speech for each sense type. Other types, such as satellite adjectives, default to noun.
CATEGORIES = {"n": "noun", "v": "verb", "a": "adjective", "r": "adverb"}

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def strip_punctuation(text: Column | str, punctuation: str = PUNCTUATION) -> Column:
    """Remove punctuation without inserting a separator: ``go,now`` becomes ``gonow``."""
    return regexp_replace(
        text, f"[{re.escape(punctuation)}]" if punctuation else "", ""
    )


def normalize(text: Column | str, punctuation: str = PUNCTUATION) -> Column:
    """Strip punctuation and lowercase text using Unicode rules, regardless of the JVM locale."""
    lowercased = lower(collate(strip_punctuation(text, punctuation), "UNICODE"))
    return lowercased.cast(StringType())


def split_on_space(text: Column | str) -> Column:
    """Split text on spaces and line breaks, keeping empty strings. Tabs are not delimiters."""
    return split(text, "[ \r\n]")


def drop_empty(tokens: Column) -> Column:
    """Remove empty strings from an array."""
    return array_remove(tokens, "")


def tokens_of(text: Column | str, punctuation: str = PUNCTUATION) -> Column:
    """Tokenize text into an array of normalized tokens, preserving their order."""
    return drop_empty(split_on_space(normalize(text, punctuation)))


def lines_of(raw_text: Column | str) -> Column:
    """Split a file's contents into an array of lines.

    A line ends at CRLF, LF or CR. One leading byte order mark is dropped, and a trailing newline
    does not add an empty line.
    """
    text = regexp_replace(raw_text, rf"\A{BYTE_ORDER_MARK}", "")
    return regexp_extract_all(text, lit(r"(?!\z)([^\r\n]*)(?:\r\n|\r|\n|\z)"), 1)


def adjacent_pairs(array_col: str, offset: int = 1) -> Column:
    """Pair array elements that are ``offset`` positions apart, as ``(first, second)`` structs."""
    num_pairs = greatest(size(array_col) - offset, lit(0))
    return arrays_zip(
        F.slice(array_col, 1, num_pairs).alias("first"),
        F.slice(array_col, 1 + offset, num_pairs).alias("second"),
    )


def sense_type_to_category(sense_type_col: str) -> Column:
    """Map a sense type to its part of speech, defaulting to ``noun`` for unknown types."""
    cases = [
        when(col(sense_type_col) == code, name) for code, name in CATEGORIES.items()
    ]
    return coalesce(*cases, lit(CATEGORIES["n"]))
