"""Group tokens into word families connected by shared lemmas."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from farelex.operators.checkpoints import checkpoint
from farelex.operators.graphs import connected_components
from farelex.text.lexicon import Lemmatizer
from farelex.text.tokens import count_tokens


def assign_word_families(lines: DataFrame, lemmatizer: Lemmatizer) -> DataFrame:
    """Assign each token a ``family``, named after its minimum token, and that family's size.

    Two tokens in the text are connected if they share a lemma under any parts of speech, and a
    family is a connected component. Each token gets an edge only to the minimum token of each of
    its lemmas, which yields the same components without generating all pairs. Unknown tokens form
    singleton families and are excluded from the graph, so its size is bounded by the lexicon.
    """
    stop_list = lemmatizer.stop_words.select(col("word").alias("token"))
    tokens = checkpoint(count_tokens(lines).join(stop_list, "token", "left_anti"))
    token_lemmas = checkpoint(
        tokens.join(lemmatizer.forms.selectExpr("form AS token", "lemma"), "token")
    )
    return tokens.join(_build_known_families(token_lemmas), "token", "left").select(
        "token",
        coalesce("family", "token").alias("family"),
        coalesce("family_tokens", lit(1)).alias("family_tokens"),
        coalesce("family_count", "count").alias("family_count"),
    )


def _build_known_families(token_lemmas: DataFrame) -> DataFrame:
    min_token = F.min("token").over(Window.partitionBy("lemma"))
    edges = token_lemmas.select(
        col("token").alias("node"), min_token.alias("neighbour")
    )
    components = connected_components(edges).withColumnRenamed("node", "token")
    members = token_lemmas.drop("lemma").distinct().join(components, "token", "left")
    family_window = Window.partitionBy("family")
    return members.withColumn("family", coalesce("root", "token")).select(
        "token",
        "family",
        count("*").over(family_window).alias("family_tokens"),
        F.sum("count").over(family_window).alias("family_count"),
    )
