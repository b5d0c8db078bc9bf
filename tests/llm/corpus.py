"""Small synthetic test corpora and pure-Python reference implementations."""

import random
import re

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Names that collide with the operators' internal columns, and names that need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "rank",
    "group",
    "count",
    "cell",
    "draw",
    "key",
    "node",
    "rows",
    "role",
)
CONFLICTING_COLUMNS += (
    "place",
    "content",
    "_salt",
    "_part",
    "_id",
    "_carried_0",
    "dotted.name",
    "back`tick",
)


def table(spark, schema, rows, partitions=3):
    """Create a DataFrame from tuples, filling missing trailing values with null."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(
        partitions
    )


def make_documents(spark, rows, partitions=3):
    return table(spark, DOCUMENTS_SCHEMA, rows, partitions)


def add_conflicting_columns(df, *extra_names):
    """Add ``CONFLICTING_COLUMNS`` and ``extra_names`` as columns, each holding its own name."""
    literal_exprs = [
        f"'{name}' AS `{name.replace('`', '``')}`"
        for name in (*CONFLICTING_COLUMNS, *extra_names)
    ]
    return df.selectExpr("*", *literal_exprs)


def are_conflicting_columns_preserved(rows):
    return bool(rows) and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def generate_text(seed, n_words):
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiouéü"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def make_edge_case_documents():
    """Return rows with nulls in each column, empty and long texts, ties, duplicate rows and ids."""
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\n\x0b\x0c\r", "a"),
        (4, "one", "b"),
        (5, "One\u00a0TWO Éİ \U0001f600 \x00\x1c", "b"),
        (6, generate_text(6, 40_000), "c"),
        (7, "x" * 50_000, "c"),
        (8, generate_text(8, 80), "a"),
        (8, generate_text(8, 80), "a"),
        (8, generate_text(9, 80), "b"),
        (None, generate_text(10, 70), "a"),
        (None, generate_text(8, 80), None),
        (None, None, None),
        (-(2**63), generate_text(11, 60), ""),
        (2**63 - 1, generate_text(11, 60), "\U0001f600"),
    ]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_component_min_ids(ids, edges):
    """Return the minimum id in each row's connected component; ``edges`` are row index pairs."""
    components = [{row} for row in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for row in merged:
                components[row] = merged
    return [
        min({ids[row] for row in component} - {None}, default=None)
        for component in components
    ]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df):
    return bool(re.search("Python|Pandas|InArrow", get_executed_plan(df)))
