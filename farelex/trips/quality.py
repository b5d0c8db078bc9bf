"""Data quality checks for trip files, including the impact of cleaning and reissues."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    month,
    sequence,
    struct,
    trunc,
    when,
)

from farelex.functions.amounts import from_hundredths, sum_or_zero
from farelex.functions.trips import total_amount_cents, file_month_start
from farelex.operators.lookup import apply_bloom_filter
from farelex.sources.tables import REPORT_COLUMNS
from farelex.sources.trip_files import (
    FIRST_ISSUE,
    build_issue_filter,
    get_latest_issues,
)
from farelex.trips.cleaning import clean_trips
from farelex.trips.cohort import compute_vendor_averages
from farelex.trips.totals import VENDOR_MONTH_KEYS, compute_trip_totals

# Columns whose zero counts, negative counts and min/max values are useful data quality signals.
MEASURED_COLUMNS = (
    "trip_distance",
    "total_amount",
    "fare_amount",
    "tip_amount",
    "payment_type",
    "passenger_count",
)


def profile_trip_columns(raw_trips: DataFrame) -> DataFrame:
    """Compute null, exact distinct, zero and negative counts and min/max per column and month.

    A single scan counts value frequencies, and all metrics are derived from those counts. Values
    are unpivoted into one column per data type to avoid string casts and loss of precision.
    """
    column_types = {
        name: dtype for name, dtype in raw_trips.dtypes if name != "file_month"
    }
    value_columns = {
        dtype: f"slot_{index}"
        for index, dtype in enumerate(sorted(set(column_types.values())))
    }
    column_index = col("place")

    def select_value(column_names: list[str]) -> Column:
        cases = (
            when(column_index == list(column_types).index(name), col(name))
            for name in column_names
        )
        return coalesce(*cases, lit(None))

    exploded_trips = raw_trips.withColumn(
        "place", explode(sequence(lit(0), lit(len(column_types) - 1)))
    )
    value_counts = exploded_trips.groupBy(
        "file_month",
        "place",
        select_value([name for name in MEASURED_COLUMNS if name in column_types])
        .cast("double")
        .alias("number"),
        *(
            select_value(
                [name for name in column_types if column_types[name] == dtype]
            ).alias(value_column)
            for dtype, value_column in value_columns.items()
        ),
    ).agg(count("*").alias("rows"))

    column_name = get(lit(list(column_types)), column_index)
    numeric_value = col("number")
    row_count = col("rows")
    is_not_null = greatest(*map(isnotnull, value_columns.values()), lit(False))

    def count_measured_rows(condition: Column) -> Column:
        return when(
            column_name.isin(*MEASURED_COLUMNS), sum_or_zero(when(condition, row_count))
        )

    profile = value_counts.groupBy("file_month", "place").agg(
        column_name.alias("column_name"),
        F.sum(row_count).alias("row_count"),
        sum_or_zero(when(~is_not_null, row_count)).alias("null_count"),
        count_if(is_not_null).alias("distinct_count"),
        count_measured_rows(numeric_value == 0).alias("zero_count"),
        count_measured_rows(numeric_value < 0).alias("negative_count"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
    )
    return profile.drop("place")


def compute_cleaning_effect_on_reports(raw_trips: DataFrame) -> DataFrame:
    """Compare vendor averages, above-average status and cancellations before and after cleaning."""

    def build_version_struct(version: str) -> Column:
        return struct(lit(version).alias("version"), *REPORT_COLUMNS)

    cleaned_trips = clean_trips(
        raw_trips.withColumn("raw", build_version_struct("raw"))
    )
    versioned_trips = cleaned_trips.select(
        inline(array("raw", build_version_struct("clean")))
    )
    totals = compute_trip_totals(versioned_trips, ["version", *VENDOR_MONTH_KEYS])
    averages = compute_vendor_averages(
        totals, F.sum("canceled_trips").alias("canceled"), by=["version"]
    )
    return averages.groupBy("vendor_id").agg(
        *(
            F.max(when(col("version") == version, col(metric))).alias(
                f"{version}_{metric}"
            )
            for metric in ("vendor_avg", "above", "canceled")
            for version in ("raw", "clean")
        )
    )


def summarize_trips_outside_file_month(trips: DataFrame, year: int) -> DataFrame:
    """Total the trips and revenue whose pickup month is null or not their file month in ``year``."""
    file_month = file_month_start(year)
    pickup_month = col("pickup_month")
    with_pickup_month = trips.withColumn(
        "pickup_month", trunc(col("pickup_ts").cast("date"), "month")
    )
    mismatched_trips = with_pickup_month.filter(~equal_null(pickup_month, file_month))
    return compute_trip_totals(mismatched_trips, ["file_month", "pickup_month"]).select(
        "file_month",
        "pickup_month",
        (_to_month_index(file_month) - _to_month_index(pickup_month)).alias(
            "months_late"
        ),
        "trips",
        from_hundredths("cents").alias("gains"),
    )


def match_refunds(raw_trips: DataFrame) -> DataFrame:
    """Reconcile refunds (negative amounts) with charges for the same ride, per vendor.

    A Bloom filter drops charges that cannot match a refund before the shuffle. The rest are counted
    per ride and amount rather than joined, so duplicate rides cannot cause a join explosion.
    """
    ride_keys = [
        "vendor_id",
        "pickup_ts",
        "dropoff_ts",
        "pu_location_id",
        "do_location_id",
    ]
    amount = col("total_amount")
    refund_count = col("refunds")
    abs_cents = col("size")
    transactions = raw_trips.filter(amount != 0).select(
        *ride_keys, amount, F.abs(total_amount_cents()).alias("size")
    )
    transaction_counts = (
        apply_bloom_filter(
            transactions, transactions.filter(amount < 0), [*ride_keys, "size"]
        )
        .groupBy(*ride_keys, "size")
        .agg(
            count_if(amount < 0).alias("refunds"), count_if(amount > 0).alias("charges")
        )
    )
    matched_count = least("refunds", "charges")
    return (
        transaction_counts.filter(refund_count > 0)
        .groupBy("vendor_id")
        .agg(
            F.sum(refund_count).alias("negative_trips"),
            F.sum(matched_count).alias("matched_refunds"),
            from_hundredths(F.sum(matched_count * abs_cents)).alias("matched_amount"),
            from_hundredths(F.sum((refund_count - matched_count) * abs_cents)).alias(
                "unmatched_amount"
            ),
        )
    )


def summarize_duplicate_trips(raw_trips: DataFrame) -> DataFrame:
    """Summarize exact duplicate rows and the revenue they add, per vendor and month.

    The reports do not deduplicate these rows, so this shows how much they may be overstated.
    """
    distinct_trips = raw_trips.groupBy(*raw_trips.columns).agg(
        count("*").alias("copies")
    )
    duplicate_count = col("copies") - 1
    return (
        clean_trips(distinct_trips)
        .groupBy(*VENDOR_MONTH_KEYS)
        .agg(
            F.sum("copies").alias("trips"),
            F.sum(duplicate_count).alias("repeated_trips"),
            from_hundredths(sum_or_zero(duplicate_count * total_amount_cents())).alias(
                "repeated_gains"
            ),
        )
    )


def diff_reissues(deliveries: DataFrame) -> DataFrame:
    """Count unchanged, removed and added rows per vendor between a month's first and latest issue.

    Trips have no primary key, so the two issues are compared as multisets of their report columns,
    and an updated trip counts as one removal and one addition.
    """
    is_reissue = col("issue_no") > FIRST_ISSUE
    latest_issues = get_latest_issues(deliveries.filter(is_reissue))
    first_and_latest = deliveries.filter(
        build_issue_filter(latest_issues)
        | build_issue_filter(dict.fromkeys(latest_issues, FIRST_ISSUE))
    )
    row_counts = first_and_latest.groupBy(*REPORT_COLUMNS).agg(
        count_if(~is_reissue).alias("before"), count_if(is_reissue).alias("after")
    )
    before_count = col("before")
    after_count = col("after")
    unchanged_count = least("before", "after")
    return row_counts.groupBy("file_month", "vendor_id").agg(
        F.sum(unchanged_count).alias("kept_rows"),
        F.sum(before_count - unchanged_count).alias("removed_rows"),
        F.sum(after_count - unchanged_count).alias("added_rows"),
        from_hundredths(
            sum_or_zero((after_count - before_count) * total_amount_cents())
        ).alias("amount_change"),
    )


def _to_month_index(date: Column) -> Column:
    return F.year(date) * 12 + month(date)
