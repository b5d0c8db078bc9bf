"""Join-based lemmatization and word category tagging.

Instead of analysing each token, the suffix rules are applied in reverse to the lexicon to build a
lookup table of all known forms. Its size depends on the word lists rather than the text, and a
single join handles stop word removal, lemmatization and tagging.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    endswith,
    instr,
    isnull,
    left,
    length,
    lit,
    struct,
    when,
)

from farelex.functions.text import sense_type_to_category
from farelex.operators.frames import union_all
from farelex.operators.lookup import Lookup
from farelex.sources.word_lists import WordLists

# Parts of speech in priority order for choosing a form's first sense.
PARTS_OF_SPEECH = ("n", "v", "a", "r")


def build_lemma_forms(word_lists: WordLists) -> DataFrame:
    """Return one row per ``(form, pos, lemma)`` with its ``sense_type`` and lowest ``priority``."""
    derivations = _build_derivations(word_lists).groupBy(
        "form", "pos", "lemma", "sense_type"
    )
    return derivations.agg(F.min("priority").alias("priority"))


def _build_derivations(word_lists: WordLists) -> DataFrame:
    """Map forms to lexicon entries by exact match, irregular form or a single suffix rule.

    Suffix rules do not apply to forms listed as irregular under the same part of speech.
    """
    lexicon = word_lists.lexicon
    irregular = word_lists.irregular_forms
    stem = left("lemma", length("lemma") - length("replacement"))
    regular = (
        lexicon.join(word_lists.suffix_rules, "pos")
        .filter(endswith("lemma", "replacement"))
        .withColumns({"form": concat(stem, "suffix"), "priority": col("rule_order")})
        .join(irregular, ["form", "pos"], "left_anti")
    )
    derivations = [
        lexicon.withColumns({"form": col("lemma"), "priority": lit(0)}),
        lexicon.join(irregular, ["lemma", "pos"]).withColumn("priority", lit(1)),
        regular,
    ]
    return union_all(derivations).select(
        "form", "pos", "lemma", "sense_type", "priority"
    )


class Lemmatizer:
    """Drops stop words from a DataFrame with a ``token`` column and adds lexicon annotations.

    ``noun_lemma``
        The token's shortest noun lemma, falling back to the token itself.
    ``word``
        The shortest verb lemma of ``noun_lemma``, falling back to ``noun_lemma`` itself.
    ``sense_type``, ``category``
        The type of the token's first sense (null if unknown) and the corresponding category.

    ``forms`` has the schema returned by ``build_lemma_forms``, and may be a stored copy of its
    output.
    """

    def __init__(self, forms: DataFrame, stop_words: DataFrame):
        self.forms = forms
        self.stop_words = stop_words

    @classmethod
    def of(cls, word_lists: WordLists) -> "Lemmatizer":
        """Create a lemmatizer with forms derived from the word lists."""
        return cls(_build_derivations(word_lists), word_lists.stop_words)

    def annotate_vocabulary(self, vocabulary: DataFrame) -> DataFrame:
        """Annotate a table of distinct tokens. The join key is unique, so there is no skew."""
        return _drop_flagged_stop_words(
            _resolve_annotations(vocabulary.join(self._dictionary, "token", "left"))
        )

    def annotate(self, tokens: DataFrame) -> DataFrame:
        """Annotate a table of repeated tokens whose distribution may be heavily skewed."""
        return _drop_flagged_stop_words(self.annotate_all(tokens))

    def annotate_all(self, tokens: DataFrame) -> DataFrame:
        """Like ``annotate``, but keep the stop words and flag them in ``is_stop``."""
        return _resolve_annotations(self._lookup.attach(tokens, "left"))

    @cached_property
    def _lookup(self) -> Lookup:
        return Lookup(self._dictionary, ["token"])

    @cached_property
    def _dictionary(self) -> DataFrame:
        """Lookup table with one row per known form or stop word. Missing lemmas are null."""
        stop_list = self.stop_words.select(col("word").alias("form"))
        pos_order = instr(lit("".join(PARTS_OF_SPEECH)), col("pos"))
        first_sense = F.min(struct(pos_order, "priority", "lemma", "sense_type"))
        tokens = (
            union_all([self.forms, stop_list])
            .groupBy(col("form").alias("token"))
            .agg(
                bool_or(isnull("pos")).alias("is_stop"),
                first_sense["sense_type"].alias("sense_type"),
                _pick_shortest_lemma("n").alias("noun_lemma"),
            )
        )
        verbs = build_lemma_map(self.forms, "v").toDF("verb_form", "word")
        join_key = coalesce("noun_lemma", "token")
        return tokens.join(verbs, join_key == col("verb_form"), "left").drop(
            "verb_form"
        )


def build_lemma_map(forms: DataFrame, pos: str) -> DataFrame:
    """Map each ``form`` to its shortest ``lemma`` for the given part of speech."""
    candidates = forms.filter(col("pos") == pos)
    return candidates.groupBy("form").agg(_pick_shortest_lemma(pos).alias("lemma"))


def lemmatize_as(tokens: DataFrame, forms: DataFrame, pos: str) -> DataFrame:
    """Replace each ``token`` with its lemma for the given part of speech, if it has one."""
    lemmas = Lookup(build_lemma_map(forms, pos).toDF("token", "_lemma"), ["token"])
    lemmatized = lemmas.attach(tokens, "left").withColumn(
        "token", coalesce("_lemma", "token")
    )
    return lemmatized.select(*tokens.columns)


def _pick_shortest_lemma(pos: str) -> Column:
    candidate = struct(length("lemma"), "priority", "lemma")
    return F.min(when(col("pos") == pos, candidate))["lemma"]


def _resolve_annotations(joined: DataFrame) -> DataFrame:
    return joined.withColumns(
        {
            "is_stop": coalesce("is_stop", lit(False)),
            "noun_lemma": coalesce("noun_lemma", "token"),
            "word": coalesce("word", "noun_lemma", "token"),
            "category": sense_type_to_category("sense_type"),
        }
    )


def _drop_flagged_stop_words(annotated: DataFrame) -> DataFrame:
    return annotated.filter("NOT is_stop").drop("is_stop")
