"""Streaming jobs for raw trips. Each job cleans the trips first."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_add, date_sub, last_day, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from farelex.functions.amounts import Number, to_hundredths, earnings_per_mile
from farelex.functions.trips import (
    SURCHARGE_RATE,
    file_month_start,
    has_positive_distance,
)
from farelex.operators.frames import create_empty_df
from farelex.sources.folders import Folder
from farelex.sources.store import Table, TableStore
from farelex.sources.tables import SCHEMAS
from farelex.sources.upserts import upsert_totals, sum_by_key, union_with_existing
from farelex.streaming.base import IncrementalMergeJob, StreamJob
from farelex.trips.activity import (
    SHIFT_GAP_MINUTES,
    merge_shift_fragments,
    compute_shift_earnings,
    build_shift_fragments,
)
from farelex.trips.cleaning import clean_trips
from farelex.trips.cohort import canceled_trips_per_month
from farelex.trips.surcharge import apply_card_surcharge
from farelex.trips.totals import (
    VENDOR_MONTH_KEYS,
    build_earnings_columns,
    compute_trip_totals,
)

# A batch covers most vendors but few months and days, so keys lead with the month or day.
MONTHLY_EARNINGS = Table(
    "earnings_per_month",
    key=("file_month", "vendor_id"),
    schema="""vendor_id bigint, file_month int, trips bigint, gains double, distance double,
        average_gains double""",
)
VENDOR_TOTALS = Table("vendor_totals", key=("file_month", "vendor_id"))
COHORT_CANCELLATIONS = Table(
    "cohort_cancellations",
    schema="vendor_id bigint, file_month int, canceled_trips bigint",
)
DAILY_TOTALS = Table(
    "daily_totals",
    key=("pickup_date",),
    schema="""pickup_date date, trips bigint, canceled_trips bigint, centimiles bigint,
        moving_centimiles bigint, cents bigint, moving_cents bigint""",
)
QUARANTINED_TRIPS = Table("set_aside", schema=SCHEMAS["taxi_trips"])
DAILY_SHIFTS = Table(
    "daily_shifts",
    key=("day", "vendor_id"),
    schema="""vendor_id bigint, day date, first_pickup_ts timestamp_ntz,
        last_pickup_ts timestamp_ntz, trips bigint, cents bigint, centimiles bigint""",
)


class CleanTrips(StreamJob):
    """Appends cleaned trips with their ``surcharged_amount`` exactly once, partitioned by month."""

    def __init__(self, spark: SparkSession, path: str, rate: Number = SURCHARGE_RATE):
        super().__init__(spark, path)
        self.rate = rate
        self.output = f"{self.path}/trips"

    def result(self) -> DataFrame:
        """Return all trips written so far."""
        schema = StructType.fromDDL(
            f"{SCHEMAS['taxi_trips']}, surcharged_amount double"
        )
        if not Folder(self.spark, self.path).exists("trips"):
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.output).select(*schema.names)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        surcharged = apply_card_surcharge(
            clean_trips(stream), self.rate, into="surcharged_amount"
        )
        writer = surcharged.writeStream.format("parquet").option("path", self.output)
        return writer.partitionBy("file_month")


class MonthlyEarnings(IncrementalMergeJob):
    """Maintains each vendor's monthly earnings per mile. Late data is accepted for any month."""

    def result(self) -> DataFrame:
        """Return totals and earnings per mile by vendor and month for positive-distance trips."""
        return self.store().read(MONTHLY_EARNINGS)

    def _fold(self, store: TableStore, batch: DataFrame) -> None:
        totals = compute_trip_totals(clean_trips(batch).filter(has_positive_distance()))
        changes = totals.select(*VENDOR_MONTH_KEYS, "trips", "cents", "centimiles")
        merged = sum_by_key(
            union_with_existing(
                store, MONTHLY_EARNINGS, changes, _convert_to_hundredths
            ),
            VENDOR_MONTH_KEYS,
        )
        store.upsert(
            MONTHLY_EARNINGS,
            merged.select(*VENDOR_MONTH_KEYS, "trips", *build_earnings_columns()),
        )


class CohortCancellations(IncrementalMergeJob):
    """Maintains monthly cancellation counts for above-average vendors.

    Each batch can change the average and move any vendor into or out of the cohort, so the report
    is recomputed every time. It uses the stored totals rather than rereading earlier trips.
    """

    def result(self) -> DataFrame:
        """Return the cancellation report for all trips processed so far."""
        return self.store().read(COHORT_CANCELLATIONS)

    def _fold(self, store: TableStore, batch: DataFrame) -> None:
        upsert_totals(store, VENDOR_TOTALS, compute_trip_totals(clean_trips(batch)))
        store.replace(
            COHORT_CANCELLATIONS, canceled_trips_per_month(store.read(VENDOR_TOTALS))
        )


class DailyEarnings(IncrementalMergeJob):
    """Maintains earnings per mile and cancellation counts by pickup date.

    A trip is accepted if its pickup date is at most ``days_before`` days before its file month in
    ``year`` and at most ``days_after`` days after it. Other trips are quarantined. Validating
    against the file month instead of a watermark prevents a far-future timestamp from making
    valid trips look late.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        year: int,
        days_before: int = 7,
        days_after: int = 1,
    ):
        super().__init__(spark, path)
        self.year = year
        self.days_before = days_before
        self.days_after = days_after

    def result(self) -> DataFrame:
        """Return the accepted trip count, cancellations and earnings per mile for each day."""
        earnings = earnings_per_mile("moving_cents", "moving_centimiles").alias(
            "average_gains"
        )
        daily_totals = self.store().read(DAILY_TOTALS)
        return daily_totals.select("pickup_date", "trips", "canceled_trips", earnings)

    def set_aside(self) -> DataFrame:
        """Return cleaned trips quarantined for late filing or an invalid or null pickup time."""
        return self.store().read(QUARANTINED_TRIPS)

    def _fold(self, store: TableStore, batch: DataFrame) -> None:
        trips = clean_trips(batch).withColumn(
            "pickup_date", col("pickup_ts").cast("date")
        )
        is_accepted = self._is_accepted()
        daily_totals = compute_trip_totals(trips.filter(is_accepted), ["pickup_date"])
        upsert_totals(store, DAILY_TOTALS, daily_totals)
        store.append(QUARANTINED_TRIPS, trips.filter(~is_accepted).drop("pickup_date"))

    def _is_accepted(self) -> Column:
        month_start = file_month_start(self.year)
        min_date = date_sub(month_start, self.days_before)
        max_date = date_add(last_day(month_start), self.days_after)
        return coalesce(col("pickup_date").between(min_date, max_date), lit(False))


class VendorShifts(IncrementalMergeJob):
    """Sessionizes each vendor's trips into shifts. A late trip may extend a shift or merge two.

    Stored shifts are split at midnight, so a batch updates only the vendor-days that it contains.
    """

    def __init__(
        self, spark: SparkSession, path: str, gap_minutes: int = SHIFT_GAP_MINUTES
    ):
        super().__init__(spark, path)
        self.gap_minutes = gap_minutes

    def result(self) -> DataFrame:
        """Return all shifts so far, including those that are still open."""
        return compute_shift_earnings(
            merge_shift_fragments(self.store().read(DAILY_SHIFTS), self.gap_minutes)
        )

    def _fold(self, store: TableStore, batch: DataFrame) -> None:
        fragments = build_shift_fragments(clean_trips(batch), self.gap_minutes)
        combined = union_with_existing(store, DAILY_SHIFTS, fragments)
        store.upsert(
            DAILY_SHIFTS, merge_shift_fragments(combined, self.gap_minutes, by=["day"])
        )


def _convert_to_hundredths(earnings: DataFrame) -> DataFrame:
    """Recover exact totals in cents and centimiles from their stored nearest-double values."""
    exact_cols = to_hundredths("gains").alias("cents"), to_hundredths("distance").alias(
        "centimiles"
    )
    return earnings.select(*VENDOR_MONTH_KEYS, "trips", *exact_cols)
