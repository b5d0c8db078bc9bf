"""Topic modelling with probabilistic latent semantic analysis (PLSA; Hofmann, 1999).

The corpus is a sparse document-term matrix with one document per work. The model is a table of
topic weights for each work and each word. Every iteration uses all works and words, and neither
the matrix nor the model has to fit on one machine.
"""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    exp,
    expr,
    from_json,
    get,
    lit,
    log,
    log1p,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from farelex.operators.checkpoints import checkpoint, checkpoint_as_table
from farelex.operators.factorization import unit_vectors
from farelex.operators.matrices import BlockMatrix, Step, is_item
from farelex.operators.ranking import get_top_k_per_group
from farelex.text.lexicon import Lemmatizer
from farelex.text.works import work_word_counts

# Dimensions beyond one per topic in the work embeddings used to initialize the topics.
EXTRA_DIMENSIONS = 4

# Inverse temperature: how strongly a work's initial mixture favours the nearest topic anchors.
INITIAL_CONTRAST = 8

# Added to every topic weight to avoid zero probabilities.
EPSILON = 1e-9


def infer_work_topics(
    lines: DataFrame,
    lemmatizer: Lemmatizer,
    topics: int = 12,
    num_top_words: int = 10,
    iterations: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Return the ``share`` of each ``topic`` per work, with its top words in ``leading_words``.

    Shares sum to 1 for every work with at least one word.
    """
    works, words = fit_topics(lines, lemmatizer, topics, iterations, seed)
    top_words = get_top_k_per_group(
        words, num_top_words, [desc("weight"), "word"], within=["topic"]
    )
    sorted_words = sort_array(collect_list(struct("rank", "word")))["word"]
    labels = top_words.groupBy("topic").agg(
        array_join(sorted_words, " ").alias("leading_words")
    )
    labelled = works.join(broadcast(labels), "topic", "left")
    return labelled.select("work_id", "topic", "share", "leading_words")


def fit_topics(
    lines: DataFrame,
    lemmatizer: Lemmatizer,
    topics: int,
    iterations: int,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Fit PLSA and return ``(work_id, topic, share)`` and ``(word, topic, weight)`` DataFrames.

    Each expectation-maximization (EM) step splits every matrix entry across topics in proportion
    to the product of its work and word topic weights, then sums the parts by word and by work.
    """
    if topics < 1:
        raise ValueError(f"topics must be at least 1, got {topics}")
    # TF-IDF downweights repeats within a work and words common to most works, but never to zero.
    counts = checkpoint_as_table(work_word_counts(lines, lemmatizer))
    entries = counts.select("work_id", "word", log1p("count")).toDF(
        "item", "context", "weight"
    )
    matrix = BlockMatrix(entries)
    num_works, vocab_size = matrix.margins.agg(
        count("item"), count_distinct("context")
    ).first()
    idf = when(is_item(), 1.0).otherwise(log((num_works + 1) / col("cells")))

    works = matrix.margins.filter(is_item()).join(
        _init_topic_mixtures(matrix, topics, seed), "item"
    )
    words = matrix.margins.filter(~is_item()).withColumn("vector", lit([0.0] * topics))
    model = matrix.sweep(
        words.unionByName(works).withColumn("scale", idf), _make_refit_step(None)
    )
    for _ in range(iterations):
        sums = (expr(f"nvl(sum(vector[{topic}]), 0)") for topic in range(topics))
        topic_totals = (
            np.array(model.filter(~is_item()).agg(*sums).first()) + EPSILON * vocab_size
        )
        model = matrix.sweep(
            matrix.pooled(model, topics), _make_refit_step(topic_totals)
        )

    total = aggregate("vector", lit(0.0), lambda acc, weight: acc + weight)
    works = model.filter(is_item()).withColumns(
        {"work_id": col("item"), "total": total}
    )
    shares = transform("vector", lambda weight: weight / col("total"))
    weights = array(*(F.sum(col("vector")[topic]) + EPSILON for topic in range(topics)))
    by_word = model.filter(~is_item()).groupBy(col("context").alias("word"))
    words = by_word.agg(weights.alias("weights"))
    return (
        works.select("work_id", posexplode(shares).alias("topic", "share")),
        words.select("word", posexplode("weights").alias("topic", "weight")),
    )


def _make_refit_step(topic_totals: np.ndarray | None) -> Step:
    """Build an EM step that updates works and then words, given each topic's total word weight.

    On the first pass ``topic_totals`` is ``None``, and words are initialized from their works.
    """

    def step(
        vectors: np.ndarray,
        work_indices: np.ndarray,
        word_indices: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        size = vectors.shape[1]
        word_probs = (
            np.ones_like(vectors)
            if topic_totals is None
            else (vectors + EPSILON) / topic_totals[:, None]
        )

        def compute_expected_counts(
            target: np.ndarray,
            target_idx: np.ndarray,
            fixed: np.ndarray,
            fixed_idx: np.ndarray,
        ) -> np.ndarray:
            scale = weights / sum(
                target_row[target_idx] * fixed_row[fixed_idx]
                for target_row, fixed_row in zip(target, fixed)
            )
            return target * [
                np.bincount(target_idx, scale * fixed_row[fixed_idx], size)
                for fixed_row in fixed
            ]

        if topic_totals is not None:
            is_work = np.bincount(work_indices, minlength=size) > 0
            vectors = (
                compute_expected_counts(vectors, work_indices, word_probs, word_indices)
                + EPSILON * is_work
            )
        return vectors + compute_expected_counts(
            word_probs, word_indices, vectors, work_indices
        )

    return step


def _init_topic_mixtures(matrix: BlockMatrix, topics: int, seed: int) -> DataFrame:
    """Initialize topic mixtures from work embeddings, picking anchors by farthest-first traversal.

    Random initialization would converge much more slowly and often merge two distinct topics.
    """
    work_sizes = matrix.margins.filter(is_item()).select(
        "item", col("cells").alias("words")
    )
    avg_words = work_sizes.agg(avg("words")).first()[0] or 0.0
    damping = 1 / sqrt(col("cells") + when(is_item(), avg_words).otherwise(topics))
    embeddings = unit_vectors(
        matrix.pattern(), damping, topics + EXTRA_DIMENSIONS, seed
    )
    works = checkpoint(embeddings.join(work_sizes, "item"))

    anchors = []
    for _ in range(topics):
        distance = 1 - coalesce(
            array_max(_anchor_cosine_similarities(anchors)), lit(0.0)
        )
        # Downweight works with few words, whose embeddings are mostly noise.
        score = distance * col("words") / (col("words") + avg_words)
        anchors += [
            row["vector"] for row in works.orderBy(score.desc(), "item").head(1)
        ]
    similarities = works.withColumn("cosines", _anchor_cosine_similarities(anchors))
    initial_weights = (
        exp(INITIAL_CONTRAST * get("cosines", topic)) for topic in range(topics)
    )
    return similarities.select("item", array(*initial_weights).alias("vector"))


def _anchor_cosine_similarities(anchors: Sequence[Sequence[float]]) -> Column:
    def dot_product(anchor: Column) -> Column:
        products = zip_with("vector", anchor, lambda x, y: x * y)
        return aggregate(products, lit(0.0), lambda acc, product: acc + product)

    return transform(
        from_json(lit(json.dumps(anchors)), "array<array<double>>"), dot_product
    )
