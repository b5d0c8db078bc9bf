"""Allow or block URLs by host and path rules, using a sort-merge range join.

Keys use the reversed host, so ``www.example.net/en/`` becomes ``net.example.www.?/en/``. All keys
under a domain or path then share a prefix and form one contiguous interval in sort order. The
intervals nest, so a sweep over the sorted keys and interval endpoints treats the rules as a stack
with the longest matching rule on top. The rules table can be any size and is never broadcast.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    col,
    collect_set,
    concat,
    explode,
    expr,
    get,
    inline,
    last,
    length,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    substring,
    translate,
    when,
)

from farelex.llm.columns import (
    PassthroughColumns,
    null_to_empty,
    get_shuffle_partitions,
)
from farelex.operators.checkpoints import checkpoint
from farelex.operators.frames import long_array
from farelex.operators.lookup import Lookup

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"
RESULT_COLUMNS = ("host", "path", "rule", "verdict")

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_UTF8_UPPER_BOUND = b"\xff"
_RANGES_PER_TASK = 4
_SAMPLES_PER_RANGE = 10
_BOUND_BYTES = 256


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default_verdict: str = ALLOW,
    normalize_hosts: bool = False,
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` to rows with a ``url``.

    A rule ``(host, path, verdict)`` matches its host and all subdomains if its path is a prefix of
    the URL's; an empty or null path matches any path. The longest rule wins, with ties going to the
    longer host, then to a block. If no rule matches, ``rule`` is null and ``default_verdict``
    applies. ASCII letters in hosts are lowercased. ``normalize_hosts`` also strips any user info,
    port and trailing dot from the URL's host.

    A URL that is null or lacks ``://`` has an empty host and path. Rules without a host never
    match, and an unknown verdict raises an error. URLs are matched in full, regardless of length.
    Duplicate rows are preserved, and empty input yields empty output. Other columns pass through
    unless overwritten by a result column of the same name.
    """
    if default_verdict not in (ALLOW, BLOCK):
        raise ValueError(
            f"default must be {ALLOW!r} or {BLOCK!r}, got {default_verdict!r}"
        )
    host, path = (regexp_extract(null_to_empty("url"), _URL_PATTERN, i) for i in (1, 2))
    if normalize_hosts:
        host = regexp_replace(host, r"(?s)\A.*@|\.?(:\d*)?\z", "")
    passthrough = PassthroughColumns(pages, RESULT_COLUMNS)
    rows = pages.select(
        *passthrough.stowed, _ascii_lower(host).alias("host"), path.alias("path")
    )

    intervals = checkpoint(_rules_to_intervals(rules))
    probes = checkpoint(
        _build_probe_keys(rows.select("host", "path").distinct(), intervals)
    )
    best_matches = (
        _sweep_intervals(intervals, probes)
        .groupBy("host", "path")
        .agg(F.max("top").alias("best"))
    )
    verdict_lookup = Lookup(
        best_matches.select("host", "path", "best.rule", "best.verdict"),
        ["host", "path"],
    )
    with_verdict = verdict_lookup.attach(rows, "left").fillna(
        {"verdict": default_verdict}
    )
    return with_verdict.select(*passthrough.restored, *RESULT_COLUMNS)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reversed_host_labels() -> Column:
    return reverse(split("host", r"\."))


def _build_lookup_key(labels: Column, *suffixes: Column | str) -> Column:
    return concat(array_join(labels, "."), lit("."), *suffixes).cast("binary")


def _rules_to_intervals(rules: DataFrame) -> DataFrame:
    """Convert each distinct rule to a key interval ``[low, high)`` and its stack ``entry``."""
    host = col("host")
    path = col("path")
    verdict = col("verdict")
    verdict_error = raise_error(f"A rule's verdict must be {ALLOW} or {BLOCK}")
    validated_verdict = when(verdict.isin(ALLOW, BLOCK), verdict).otherwise(
        verdict_error
    )
    distinct_rules = rules.groupBy(
        _ascii_lower(host).alias("host"), null_to_empty("path").alias("path")
    ).agg(F.max(validated_verdict).alias("verdict"))
    low = _build_lookup_key(
        _reversed_host_labels(), when(path != "", concat(lit("?"), path)).otherwise("")
    )
    rule_name = concat(host, path)
    entry = struct(
        length(rule_name).alias("length"),
        length(host).alias("reach"),
        rule_name.alias("rule"),
        verdict,
    )
    return distinct_rules.filter(
        host.rlike(r"\A[^/?#]+\z") & ~path.rlike("[?#]")
    ).select(
        low.alias("low"),
        concat(low, lit(_UTF8_UPPER_BOUND)).alias("high"),
        when(path != "", size(_reversed_host_labels())).alias("path_rule_labels"),
        entry.alias("entry"),
    )


def _build_probe_keys(host_paths: DataFrame, intervals: DataFrame) -> DataFrame:
    """Build the lookup keys for each host and path.

    The full key matches all domain-wide rules. A parent domain's path rules sort elsewhere, so an
    extra key is added for each parent depth that has such rules. The host is appended to each key
    to avoid a hot key when many sites share a path.
    """
    rule_depths = intervals.agg(collect_set("path_rule_labels")).first()[0]
    host_depth = size(_reversed_host_labels()).cast("long")
    depths = array_append(
        F.filter(long_array(sorted(rule_depths)), lambda depth: depth < host_depth),
        host_depth,
    )
    labels = F.slice(_reversed_host_labels(), 1, col("labels").cast("int"))
    key = _build_lookup_key(labels, lit("?"), "path", lit("#"), "host")
    return host_paths.withColumn("labels", explode(depths)).select(
        "host", "path", key.alias("key")
    )


def _sweep_intervals(intervals: DataFrame, probes: DataFrame) -> DataFrame:
    """Return each probe inside an interval, with the innermost interval's entry as ``top``.

    The key space is split into ranges that are swept in parallel, and an interval is pushed and
    popped in every range it overlaps. The stack height is the running sum of pushes and pops, and
    the top of the stack is the last entry pushed at that height.
    """
    bounds = _sample_range_bounds(probes.select("key").union(intervals.select("low")))
    overlapping_ranges = sequence(
        _find_range_index("low", bounds), _find_range_index("high", bounds)
    )
    push = struct(col("low").alias("key"), lit(1).alias("step"), "entry")
    pop = struct(
        col("high").alias("key"), lit(-1).alias("step"), lit(None).alias("entry")
    )
    replicated = intervals.withColumn("range", explode(overlapping_ranges))
    stack_events = replicated.select("range", inline(array(push, pop)))
    probe_events = probes.withColumns(
        {"range": _find_range_index("key", bounds), "step": lit(0)}
    )

    def running_window(*partition_keys: str) -> Window:
        return (
            Window.partitionBy(*partition_keys)
            .orderBy("key")
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    return (
        stack_events.unionByName(probe_events, allowMissingColumns=True)
        .withColumn("height", F.sum("step").over(running_window("range")))
        .filter(col("height") > 0)
        .withColumn(
            "top",
            last("entry", ignorenulls=True).over(running_window("range", "height")),
        )
        .filter(col("step") == 0)
    )


def _sample_range_bounds(keys: DataFrame) -> list[bytes]:
    """Sample bounds that split the keys evenly. They affect only load balancing, not results."""
    sample_size = _SAMPLES_PER_RANGE * _RANGES_PER_TASK * get_shuffle_partitions(keys)
    sample = keys.sample(min(1.0, sample_size / max(keys.count(), 1)), seed=0)
    sampled_keys = {
        bytes(key)
        for (key,) in sample.select(substring("key", 1, _BOUND_BYTES)).collect()
    }
    return sorted(sampled_keys)[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _find_range_index(key_column: str, bounds: list[bytes]) -> Column:
    """Count the sorted ``bounds`` that are less than or equal to the key, using binary search."""
    literals = ", ".join(f"X'{bound.hex()}'" for bound in bounds)
    bounds_array = expr(f"array({literals})").cast("array<binary>")
    strides = long_array(1 << bit for bit in reversed(range(len(bounds).bit_length())))

    def advance(index: Column, stride: Column) -> Column:
        next_index = (index + stride).cast("int")
        return when(
            get(bounds_array, next_index - 1) <= col(key_column), next_index
        ).otherwise(index)

    return aggregate(strides, lit(0), advance)
