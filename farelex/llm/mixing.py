"""Mix data sources using weights that change during training.

A source's weight is a piecewise linear function of training time, which runs from 0 to 1. Its
integral determines how many words the source contributes, and its cumulative integral determines
when. A document is scheduled when its source's cumulative demand reaches the document's midpoint.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    lead,
    least,
    lit,
    nullif,
    posexplode,
    raise_error,
    sequence,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from farelex.llm.columns import (
    PassthroughColumns,
    null_to_empty,
    get_shuffle_partitions,
    hash_to_unit_interval,
    cast_null_columns,
    word_count,
)
from farelex.operators.checkpoints import checkpoint, checkpoint_as_table
from farelex.operators.frames import global_aggregate
from farelex.operators.lookup import Lookup
from farelex.operators.ranking import add_rank

RESULT_COLUMNS = ("size", "source_size", "target", "copies", "epoch", "position")
_CELLS_PER_TASK = 8


def assign_round_robin_schedules(
    docs: DataFrame, ramps: Sequence[tuple[float, float]]
) -> DataFrame:
    """Build schedules by assigning ramps to sources round-robin, in code point order, nulls last.

    A ramp is a pair of weights, for the start and the end of training.
    """
    sources = add_rank(docs.select("source").distinct(), [asc_nulls_last("source")])
    ramp_array = lit([[float(start), float(end)] for start, end in ramps])
    ramp = get(ramp_array, ((col("rank") - 1) % len(ramps)).cast("int"))
    return sources.select("source", posexplode(ramp).alias("time", "weight"))


def mix_sources(
    docs: DataFrame,
    schedules: DataFrame,
    volume: float = 1.0,
    most_epochs: float = 1.0,
    seed: int = 0,
    keep_unused: bool = False,
) -> DataFrame:
    """Sample ``(doc_id, text, source)`` for training: one row per copy, sorted by ``position``.

    ``schedules`` holds the breakpoints ``(source, time, weight)`` of each source's weight, which is
    zero before the first and after the last breakpoint. A budget of ``volume`` times the total word
    count is split across sources by integrated weight. Each ``target`` is capped at ``most_epochs``
    times ``source_size``, and the excess is redistributed to the other sources. Each source is
    cycled through in a seeded order until it is within half a document of its target.

    Each row also has the document's ``size`` in words, its number of ``copies`` in the mix, and a
    zero-based ``epoch``. With ``keep_unused``, unsampled documents are appended with a null epoch
    and position.

    A null ``source`` is treated as a regular source. Sources without a schedule, null texts and
    texts without words are not sampled. Texts are never truncated. Duplicate rows count as separate
    documents, and ids may be null. Ties are broken by a hash of id and text, so the result is
    deterministic regardless of partitioning. Empty input returns empty output. Other columns pass
    through unless replaced by a result column of the same name.
    """
    if volume < 0 or most_epochs < 0:
        raise ValueError("volume and most_epochs must not be negative")
    text = null_to_empty("text")
    passthrough = PassthroughColumns(docs, RESULT_COLUMNS)
    rows = cast_null_columns(docs, source="string").select(
        *passthrough.stowed,
        "source",
        word_count(text).alias("size"),
        xxhash64(lit(seed), "doc_id", text).alias("draw"),
    )
    sizes = checkpoint_as_table(rows.select("source", "size", "draw"))
    segments = Lookup(_build_schedule_segments(schedules), ["source"], match_nulls=True)
    sources = _with_targets(
        _aggregate_source_totals(sizes, segments.table), volume, most_epochs
    )

    midpoint = col("words_before") + col("size") / 2
    n_copies = greatest(ceil((col("target") - midpoint) / col("source_size")), lit(0))
    epochs = when(col("copies") > 0, sequence(lit(0), col("copies") - 1))
    target_fraction = (col("epoch") * col("source_size") + midpoint) / nullif(
        "target", lit(0)
    )
    samples = (
        _with_word_offsets(rows, sizes, sources)
        .withColumn("copies", when(col("size") > 0, n_copies).otherwise(0))
        .withColumn("epoch", explode_outer(epochs) if keep_unused else explode(epochs))
        .withColumn("demand", coalesce(target_fraction * col("weight"), lit(0.0)))
    )
    in_segment = (col("demand") >= col("area_before")) & (
        col("demand") < col("area_limit")
    )
    with_segment = segments.attach(samples, "left").filter(
        coalesce(in_segment, lit(True))
    )
    scheduled = with_segment.withColumn(
        "position", when(col("copies") > 0, _solve_schedule_time())
    )
    ordered = scheduled.orderBy(asc_nulls_last("position"), "draw", "source")
    return ordered.select(*passthrough.restored, *RESULT_COLUMNS)


def _build_schedule_segments(schedules: DataFrame) -> DataFrame:
    """Return each schedule's linear segments with nonzero weight, and the area under each."""
    time = col("time").cast("double")
    weight = col("weight").cast("double")
    is_valid = time.between(0, 1) & (weight >= 0) & (weight < float("inf"))
    error = raise_error("A schedule needs times from 0 to 1 and weights of 0 or more")
    breakpoints = cast_null_columns(schedules, source="string").select(
        "source",
        time.alias("start"),
        when(is_valid, weight).otherwise(error).alias("level"),
    )
    window = Window.partitionBy("source").orderBy("start", "level")
    duration = lead("start").over(window) - col("start")
    next_level = lead("level").over(window)
    segments = breakpoints.withColumns(
        {
            "area": duration * (col("level") + next_level) / 2,
            "slope": try_divide(next_level - col("level"), duration),
        }
    ).filter(col("area") > 0)
    area_before = F.sum("area").over(window.rowsBetween(Window.unboundedPreceding, -1))
    integrated = segments.withColumn("area_before", coalesce(area_before, lit(0.0)))
    return integrated.withColumn(
        "area_limit", lead("area_before", 1, float("inf")).over(window)
    )


def _solve_schedule_time() -> Column:
    """Solve ``level t + slope t^2 / 2 = remaining_area`` in a form that also handles zero slope."""
    remaining_area = col("demand") - col("area_before")
    level = col("level")
    root = sqrt(greatest(level * level + 2 * col("slope") * remaining_area, lit(0.0)))
    return col("start") + coalesce(
        try_divide(2 * remaining_area, level + root), lit(0.0)
    )


def _aggregate_source_totals(sizes: DataFrame, segments: DataFrame) -> DataFrame:
    weights = segments.groupBy(col("source").alias("scheduled")).agg(
        F.max(col("area_before") + col("area")).alias("weight")
    )
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("source_rows")
    )
    weighted = totals.join(weights, equal_null("source", "scheduled"), "left")
    return checkpoint(weighted.drop("scheduled").fillna({"weight": 0.0}))


def _with_targets(sources: DataFrame, volume: float, most_epochs: float) -> DataFrame:
    """Add ``target``, raising the words per unit of weight until no more sources hit their cap."""
    cap = col("source_size") * float(most_epochs)
    weight = col("weight")
    rate, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * rate > cap
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, weight.cast("decimal(38, 18)"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(weight * rate, cap))
        rate = (volume * total_words - most_epochs * capped_words) / float(
            uncapped_weight
        )
        prev_n_capped = n_capped


def _with_word_offsets(
    rows: DataFrame, sizes: DataFrame, sources: DataFrame
) -> DataFrame:
    """Add source-level totals and each row's cumulative word offset within its source.

    Each source is range-bucketed on ``draw``, with a bucket count proportional to its share of the
    rows. A bucket's running sum starts from the total of the preceding buckets, so no single task
    has to process all of a large source.
    """
    share = col("source_rows") / global_aggregate(sources, F.sum("source_rows"))
    n_buckets = ceil(share * _CELLS_PER_TASK * get_shuffle_partitions(rows))
    source_lookup = Lookup(
        sources.withColumn("cells", n_buckets), ["source"], match_nulls=True
    )

    def assign_buckets(df: DataFrame) -> DataFrame:
        bucket = floor(hash_to_unit_interval(col("draw")) * col("cells"))
        return source_lookup.attach(df).withColumn("cell", bucket)

    def sum_preceding(partition_cols: Sequence[str], order_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")

    keys = ["source", "cell"]
    bucket_sizes = assign_buckets(sizes).groupBy(*keys).agg(F.sum("size").alias("size"))
    bucket_offsets = bucket_sizes.select(
        *keys, sum_preceding(["source"], "cell").alias("cell_start")
    )
    joined = Lookup(bucket_offsets, keys, match_nulls=True).attach(assign_buckets(rows))
    return joined.withColumn(
        "words_before", col("cell_start") + sum_preceding(keys, "draw")
    )
