"""Suffix-based part-of-speech (POS) tagging for words missing from the lexicon."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    length,
    lit,
    pmod,
    right,
    sequence,
    sqrt,
    struct,
)

from farelex.operators.frames import union_all
from farelex.operators.lookup import Lookup
from farelex.operators.ranking import add_rank
from farelex.sources.word_lists import WordLists
from farelex.text.frequency import build_vocabulary
from farelex.text.lexicon import PARTS_OF_SPEECH, Lemmatizer

MAX_SUFFIX_LENGTH = 5
HOLDOUT_INTERVAL = 5


@dataclass(frozen=True)
class EndingModel:
    """Decision list that predicts the majority POS of a token's most reliable suffix.

    Reliability is the smoothed majority share minus one standard error, so a suffix seen a
    thousand times outweighs one seen in three lemmas that all agree. The empty suffix matches
    every token and provides the most common POS as a fallback.
    """

    endings: Lookup

    @classmethod
    def fit(cls, examples: DataFrame) -> "EndingModel":
        """Fit on rows with a ``token`` and its ``true_pos`` label."""
        pos_counts = (
            struct(
                count_if(col("true_pos") == pos).alias("votes"), lit(pos).alias("pos")
            )
            for pos in PARTS_OF_SPEECH
        )
        majority = greatest(*pos_counts)
        smoothed_count = count("*") + len(PARTS_OF_SPEECH)
        share = (majority["votes"] + 1) / smoothed_count
        reliability = share - sqrt(share * (1 - share) / smoothed_count)
        suffix_rules = (
            _with_suffixes(examples)
            .groupBy("ending")
            .agg(reliability.alias("reliability"), majority["pos"].alias("guess"))
        )
        return cls(Lookup(suffix_rules, ["ending"]))

    def predict(self, tokens: DataFrame) -> DataFrame:
        """Add ``guessed_pos`` to distinct rows with a ``token``. An empty model predicts noun."""
        best_pos = F.max(struct("reliability", "guess"))["guess"]
        return (
            self.endings.attach(_with_suffixes(tokens), "left")
            .groupBy(*tokens.columns)
            .agg(coalesce(best_pos, lit("n")).alias("guessed_pos"))
        )


def split_train_test(lexicon: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lemmas with a single POS into training and test sets, holding out every fifth."""
    unambiguous = (
        lexicon.groupBy(col("lemma").alias("token"))
        .agg(F.min("pos").alias("true_pos"), count("*").alias("entries"))
        .filter(col("entries") == 1)
    )
    ranked = add_rank(unambiguous.drop("entries"), ["token"])
    is_test = pmod("rank", lit(HOLDOUT_INTERVAL)) == 0
    return ranked.filter(~is_test).drop("rank"), ranked.filter(is_test).drop("rank")


def predict_word_pos(lines: DataFrame, word_lists: WordLists) -> DataFrame:
    """Predict POS for unknown tokens (``source`` corpus) and held-out lemmas (``source`` test)."""
    training_df, test_df = split_train_test(word_lists.lexicon)
    unknown_tokens = build_vocabulary(lines, Lemmatizer.of(word_lists)).filter(
        isnull("sense_type")
    )
    scoring_dfs = [
        test_df.select(lit("test").alias("source"), "token", "true_pos"),
        unknown_tokens.select(lit("corpus").alias("source"), "token"),
    ]
    return EndingModel.fit(training_df).predict(union_all(scoring_dfs))


def _with_suffixes(tokens: DataFrame) -> DataFrame:
    lengths = sequence(lit(0), least(length("token"), lit(MAX_SUFFIX_LENGTH)))
    exploded = tokens.withColumn("ending", explode(lengths))
    return exploded.withColumn("ending", right("token", "ending"))
