"""Tests that compare column expressions with pure Python reference implementations."""

import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import format_string, get, inline, length, lit, repeat, size

from farelex.functions import amounts, text
from farelex.trips.surcharge import apply_card_surcharge
from tests.builders import make_df, rows

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


@pytest.mark.parametrize("rate", ["0.02", 0.035, Decimal("-0.1"), "0.2", 0])
def test_surcharge_matches_decimal_half_up_rounding(spark, rate):
    trips = spark.range(-10_000, 10_001).selectExpr(
        "id", "1 AS payment_type", "id / 100 AS total_amount"
    )
    for cents, _, amount in apply_card_surcharge(trips, rate).collect():
        exact = Decimal(cents) / 100 * (1 + Decimal(str(rate)))
        assert amount == float(exact.quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_to_hundredths_converts_doubles_exactly(spark):
    values = [1.1, 0.29, -4.35, 99999999999.99, None, float("nan"), float("inf")]
    result = make_df(spark, "x double", zip(values)).select(amounts.to_hundredths("x"))
    assert rows(result) == list(zip([110, 29, -435, 9999999999999, None, None, None]))


def test_earnings_per_mile_is_null_for_zero_or_null_distance(spark):
    totals = make_df(
        spark, "cents long, centimiles long", [(500, 0), (500, None), (500, -200)]
    )
    assert rows(totals.select(amounts.earnings_per_mile())) == [
        (None,),
        (None,),
        (-2.5,),
    ]


@few_examples
@given(
    st.lists(
        st.text(text.PUNCTUATION + "aZ  \t\r\n-(^\\İΣß\xa0“", max_size=20), min_size=50
    )
)
def test_tokenization_matches_python_reference(spark, lines):
    def tokenize(line):
        unpunctuated = "".join(char for char in line if char not in text.PUNCTUATION)
        return re.findall("[^ \r\n]+", unpunctuated.lower())

    result = make_df(spark, "line string", zip(lines)).select(text.tokens_of("line"))
    assert rows(result) == [(tokenize(line),) for line in lines]


@few_examples
@given(st.lists(st.text("a \r\n\ufeff\u2028\x85\x0c", max_size=8), min_size=50))
def test_line_splitting_matches_python_reference(spark, files):
    def split_lines(content):
        return [
            line.decode()
            for line in content.removeprefix("\ufeff").encode().splitlines()
        ]

    result = make_df(spark, "file string", zip(files)).select(text.lines_of("file"))
    assert rows(result) == [(split_lines(content),) for content in files]


def test_lowercasing_ignores_turkish_default_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    line_df = spark.range(1).select(format_string("KING É %s", "id").alias("line"))
    tokens = line_df.select(text.tokens_of("line").alias("tokens"))
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        assert rows(tokens) == [(["king", "é", "0"],)]
    finally:
        locale.setDefault(original_locale)
    assert tokens.dtypes == [("tokens", "array<string>")]


def test_punctuation_is_configurable(spark):
    line_df = make_df(spark, "line string", [("Well-met, (King)",)])
    result = line_df.select(text.tokens_of("line", "^(-)"), text.tokens_of("line", ""))
    assert rows(result) == [(["wellmet,", "king"], ["well-met,", "(king)"])]


def test_long_line_is_not_truncated(spark):
    file_df = spark.range(1).select(repeat(lit("Word, "), 500_000).alias("file"))
    line = get(text.lines_of("file"), 0)
    assert rows(file_df.select(length(line), size(text.tokens_of(line)))) == [
        (3_000_000, 500_000)
    ]


def test_adjacent_pairs_overlap_and_require_two_items(spark):
    arrays = make_df(
        spark, "items array<string>", zip([None, [], ["a"], ["a", "a", "b"]])
    )
    assert rows(arrays.select(inline(text.adjacent_pairs("items")))) == [
        ("a", "a"),
        ("a", "b"),
    ]
