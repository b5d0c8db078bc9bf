"""Document quality rules, evaluated as a cascade that short-circuits on the first rejection.

Rules are profiled on a sample, then applied in order of rejections per unit of time. All rules are
built-in row-level expressions, so evaluating a corpus needs no shuffle. The default rules follow
Rae et al., "Scaling Language Models" (2021), appendix A, excluding the English-specific ones.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    posexplode,
    reflect,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from farelex.llm.columns import WORD_PATTERN, let, null_to_empty, words

PHRASE_WORDS = 3
SAMPLE_ROWS = 1_000

View = Callable[[Column], Column]


def whole(text: Column) -> Column:
    """Return the text unchanged."""
    return text


def lines(text: Column) -> Column:
    """Return the lines that contain at least one word."""
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting makes duplicates adjacent. Each n-gram is sorted as an integer encoding its hash and
    start index, and only n-grams that share a hash are then compared as text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(PHRASE_WORDS)]

    def encode(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

    def decode(code: Column) -> Column:
        start = code.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    last_start = size(tokens) - PHRASE_WORDS
    codes = transform(sequence(lit(0), last_start), encode)
    candidates = _find_duplicates_by_key(codes, lambda code: shiftright(code, 32))
    starts = _find_duplicates_by_key(
        transform(candidates, decode), lambda entry: entry["phrase"]
    )["start"]
    positions = transform(
        starts, lambda start: sequence(start, start + PHRASE_WORDS - 1)
    )
    return when(last_start > 0, size(array_distinct(flatten(positions)))).otherwise(0)


def _repeated_words_upper_bound(tokens: Column) -> Column:
    """Return a cheap upper bound on ``_count_repeated_words``.

    The bound holds because at least half of a repeated n-gram's occurrences come after its first.
    Hash collisions can only increase it.
    """

    def combine_hashes(prefixes: Column, next_words: Column) -> Column:
        return zip_with(
            prefixes, next_words, lambda prefix, word: xxhash64(prefix, word)
        )

    ngram_count = greatest(size(tokens) - PHRASE_WORDS + 1, lit(0))
    hashes = reduce(
        combine_hashes,
        (F.slice(tokens, 1 + offset, ngram_count) for offset in range(PHRASE_WORDS)),
    )
    duplicate_count = (ngram_count - size(array_distinct(hashes))).cast("long")
    return 2 * PHRASE_WORDS * duplicate_count


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items with a duplicate key. The key must be a prefix of the items' sort order."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            prev_item = get(sorted_items, i - 1)
            next_item = get(sorted_items, i + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), filter_duplicates)


def _make_match_counter(pattern: str) -> Callable[[Column], Column]:
    return lambda items: size(F.filter(items, lambda item: item.rlike(pattern)))


@dataclass(frozen=True)
class Metric:
    """A count computed on one view of a text: the full text, its words or its lines.

    An expensive count may provide ``at_most``, a cheaper upper bound.
    """

    name: str
    view: View
    count: Callable[[Column], Column]
    at_most: Callable[[Column], Column] | None = None


N_WORDS = Metric("n_words", words, size)
WORD_CHARS = Metric("word_chars", words, lambda tokens: length(concat_ws("", tokens)))
N_LETTER_WORDS = Metric("n_letter_words", words, _make_match_counter(r"\p{L}"))
N_REPEAT_WORDS = Metric(
    "n_repeat_words", words, _count_repeated_words, _repeated_words_upper_bound
)
N_SYMBOLS = Metric(
    "n_symbols", whole, lambda text: regexp_count(text, lit("[#*$%&|<>]"))
)
N_LINES = Metric("n_lines", lines, size)
N_DUP_LINES = Metric(
    "n_dup_lines", lines, lambda items: size(items) - size(array_distinct(items))
)
N_BULLET_LINES = Metric("n_bullet_lines", lines, _make_match_counter(r"^\s*[-*•]\s"))
N_TRUNCATED_LINES = Metric(
    "n_cut_lines", lines, _make_match_counter(r"[.…](?<=\.\.\.|…)\s*$")
)


@dataclass(frozen=True)
class Rule:
    """A document rejection rule. ``rejects`` takes the values of ``measures``, in order.

    ``screen`` is an optional, cheaper prefilter that rejects a superset of the documents this rule
    rejects. Documents that pass it skip the full check.
    """

    name: str
    measures: tuple[Metric, ...]
    rejects: Callable[..., Column]
    screen: "Rule | None" = None


def make_ratio_rule(
    name: str, numerator: Metric, denominator: Metric, max_percent: int
) -> Rule:
    """Build a rule that rejects when ``numerator`` exceeds ``max_percent``% of ``denominator``."""
    prefilter = None
    if numerator.at_most:
        prefilter = make_ratio_rule(
            name,
            Metric(numerator.name, numerator.view, numerator.at_most),
            denominator,
            max_percent,
        )
    return Rule(
        name,
        (numerator, denominator),
        lambda count, total: 100 * count > max_percent * total,
        prefilter,
    )


TOO_SHORT = Rule("too_short", (N_WORDS,), lambda n: n < 50)
REPEATED_PHRASES = make_ratio_rule("repeated_phrases", N_REPEAT_WORDS, N_WORDS, 50)
DEFAULT_RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    make_ratio_rule("repeated_lines", N_DUP_LINES, N_LINES, 50),
    make_ratio_rule("symbols", N_SYMBOLS, N_WORDS, 10),
    make_ratio_rule("bullet_list", N_BULLET_LINES, N_LINES, 90),
    make_ratio_rule("cut_off_lines", N_TRUNCATED_LINES, N_LINES, 30),
    Rule(
        "word_length",
        (WORD_CHARS, N_WORDS),
        lambda chars, n: ~chars.between(3 * n, 10 * n),
    ),
    Rule(
        "few_letters",
        (N_LETTER_WORDS, N_WORDS),
        lambda letter_words, n: 100 * letter_words < 80 * n,
    ),
)


@dataclass(frozen=True)
class RuleProfile:
    """A rule's rejection rate and mean runtime per document, measured on a sample."""

    rule: Rule
    rejection_rate: float
    nanoseconds: float


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleProfile]:
    """Profile each rule separately on about ``sample_rows`` documents sampled from the full input.

    Each rule is timed inside the tasks, so the timings exclude job overhead.
    """
    if not rules:
        return []
    clock = reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def build_trial(rule: Rule) -> Column:
        def time_rule(text: Column) -> Column:
            rejected = (
                _first_rejection([rule], {whole: text}, {}).isNotNull().cast("int")
            )
            return struct(
                clock.alias("began"), rejected.alias("rejected"), clock.alias("ended")
            )

        return let(null_to_empty("text"), time_rule)

    sample = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0)
    trials = sample.select(
        posexplode(array(*map(build_trial, rules))).alias("rule", "trial")
    )
    means = trials.groupBy("rule").agg(
        avg("trial.rejected"), avg(col("trial.ended") - col("trial.began"))
    )
    stats_by_rule = {i: stats for i, *stats in means.collect()}
    return [
        RuleProfile(rule, *stats_by_rule.get(i, (0, 0))) for i, rule in enumerate(rules)
    ]


def order_rules_by_efficiency(profiles: Sequence[RuleProfile]) -> list[Rule]:
    """Sort rules by rejections per unit of time, descending, with the fastest first on ties."""

    def sort_key(profile: RuleProfile) -> tuple[float, float]:
        return (
            -profile.rejection_rate / max(profile.nanoseconds, 1),
            profile.nanoseconds,
        )

    return [profile.rule for profile in sorted(profiles, key=sort_key)]


def apply_cascade(
    docs: DataFrame, cascade: Sequence[Rule], report: Sequence[Metric] = ()
) -> DataFrame:
    """Evaluate the rules on every document in the given order. See ``evaluate_quality``."""

    def evaluate(views: Mapping[View, Column]) -> Column:
        def build_result(values: Column) -> Column:
            precomputed = {metric: values[i] for i, metric in enumerate(report)}
            metric_cols = [
                value.alias(metric.name) for metric, value in precomputed.items()
            ]
            return struct(
                *metric_cols,
                _first_rejection(cascade, views, precomputed).alias("rejected_by"),
            )

        return let(
            array(*(_compute_metric(metric, views) for metric in report)), build_result
        )

    result = let(
        null_to_empty("text"), lambda text: _with_views(report, {whole: text}, evaluate)
    )
    passthrough = docs.drop(*(metric.name for metric in report), "rejected_by", "kept")
    # Use a generator so that a downstream filter on the result does not re-evaluate the cascade.
    evaluated = passthrough.select("*", inline(array(result)))
    return evaluated.withColumn("kept", col("rejected_by").isNull())


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[Metric] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add the ``report`` metrics, ``rejected_by`` and ``kept`` to documents with a ``text`` column.

    The sample only determines rule order, so it never affects ``kept``. If multiple rules reject a
    document, the one named in ``rejected_by`` can vary between runs. Reported metrics are computed
    for every document; others only when the cascade reaches their rule.

    Null text is treated as empty, and therefore too short. Texts are evaluated in full regardless
    of length. Rows are evaluated independently, including duplicates, and empty input returns empty
    output. Other columns pass through unless replaced by a result column of the same name.
    """
    return apply_cascade(
        docs, order_rules_by_efficiency(profile_rules(docs, rules, sample_rows)), report
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, with all columns unchanged."""
    cascade = order_rules_by_efficiency(profile_rules(docs, rules, sample_rows))
    rejection = let(
        null_to_empty("text"), lambda text: _first_rejection(cascade, {whole: text}, {})
    )
    return docs.filter(rejection.isNull())


def _first_rejection(
    cascade: Sequence[Rule],
    views: Mapping[View, Column],
    precomputed: Mapping[Metric, Column],
) -> Column:
    """Return the name of the first rejecting rule, or null. Views are computed on first use."""
    if not cascade:
        return lit(None).cast("string")
    rule, *remaining_rules = cascade
    prefilter = None if precomputed.keys() >= set(rule.measures) else rule.screen

    def apply_rule(views: Mapping[View, Column]) -> Column:
        def fails(check: Rule) -> Column:
            values = (
                precomputed[m] if m in precomputed else _compute_metric(m, views)
                for m in check.measures
            )
            return check.rejects(*values)

        rejection = when(
            fails(prefilter) & fails(rule) if prefilter else fails(rule), rule.name
        )
        return rejection.otherwise(
            _first_rejection(remaining_rules, views, precomputed)
        )

    return _with_views(
        [*rule.measures, *(prefilter.measures if prefilter else ())], views, apply_rule
    )


def _with_views(
    metrics: Sequence[Metric],
    views: Mapping[View, Column],
    body: Callable[[Mapping[View, Column]], Column],
) -> Column:
    """Call ``body`` with ``views`` plus any missing views that ``metrics`` require."""
    view = next((metric.view for metric in metrics if metric.view not in views), None)
    if view is None:
        return body(views)
    return let(
        view(views[whole]),
        lambda view_col: _with_views(metrics, {**views, view: view_col}, body),
    )


def _compute_metric(metric: Metric, views: Mapping[View, Column]) -> Column:
    return metric.count(views[metric.view]).cast("long")
