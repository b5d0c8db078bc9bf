"""Vendor activity metrics: hourly earnings, peak trip concurrency and shift sessionization."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hour,
    isnotnull,
    isnull,
    lit,
    minute,
    stack,
    struct,
    weekday,
    when,
)

from farelex.functions.amounts import (
    from_hundredths,
    earnings_per_mile,
    sum_or_zero,
    integer_divide,
)
from farelex.functions.trips import (
    MAX_PLAUSIBLE_MILES,
    MAX_PLAUSIBLE_MINUTES,
    distance_centimiles,
    total_amount_cents,
    has_positive_distance,
    has_distance_and_amount,
    trip_duration_seconds,
)
from farelex.operators.checkpoints import checkpoint
from farelex.operators.partitions import get_partition_count
from farelex.trips.totals import build_sum_columns

SHIFT_GAP_MINUTES = 60
LOAD_SLOT_MINUTES = 15

# Aim for at least this many groups of trips per task to reduce skew.
TASK_GROUPS = 8

# Maximum number of fleets (high-volume vendors) to list. Above it, all vendors count as fleets.
MOST_FLEETS = 2_000


def compute_earnings_per_hour(
    trips: DataFrame,
    most_miles: float = MAX_PLAUSIBLE_MILES,
    max_minutes: float = MAX_PLAUSIBLE_MINUTES,
) -> DataFrame:
    """Compute earnings per metered hour and per mile, by weekday (Monday = 1) and pickup hour.

    Slow traffic inflates earnings per mile, so hourly earnings better reflect profitability. The
    metrics use the ``trips`` that have an amount, a distance of up to ``most_miles`` and a
    duration of up to ``max_minutes``. All others are counted in ``left_out_trips``. Trips with a
    null pickup time are grouped in a separate row.
    """
    is_valid = (
        has_distance_and_amount()
        & (col("trip_distance") <= most_miles)
        & trip_duration_seconds().between(1, max_minutes * 60)
    )
    totals = trips.groupBy(
        (weekday("pickup_ts") + 1).alias("weekday"),
        hour("pickup_ts").alias("pickup_hour"),
    ).agg(
        count_if(is_valid).alias("trips"),
        (count("*") - count_if(is_valid)).alias("left_out_trips"),
        F.sum(when(is_valid, total_amount_cents())).alias("cents"),
        F.sum(when(is_valid, distance_centimiles())).alias("centimiles"),
        (F.sum(when(is_valid, trip_duration_seconds())) / 3600).alias("hours"),
    )
    return totals.select(
        "weekday",
        "pickup_hour",
        "trips",
        "left_out_trips",
        earnings_per_mile().alias("average_gains"),
        (from_hundredths("cents") / col("hours")).alias("gains_per_hour"),
        (from_hundredths("centimiles") / col("hours")).alias("miles_per_hour"),
    )


def compute_vendor_peak_load(trips: DataFrame) -> DataFrame:
    """Compute each vendor's peak number of concurrent trips and when it first occurred.

    Trips are deduplicated on vendor and timestamps, and the drop-off time is exclusive. Each time
    slot's local peak is offset by the load carried over from earlier slots.
    """
    vendor_window = Window.partitionBy("vendor_id").orderBy("day", "slot")
    carryover_load = F.sum("change").over(vendor_window) - col("change")
    ride_counts = checkpoint(_count_rides(trips))
    tasks = _estimate_task_count(ride_counts)
    minutes, fleets = _choose_slot_width(ride_counts, tasks)
    local_peaks = slot_peaks(trips, tasks, minutes, fleets).repartition(
        tasks, "vendor_id"
    )
    adjusted_peaks = local_peaks.withColumn("load", col("load") + carryover_load)
    return _find_earliest_peak(adjusted_peaks, "vendor_id").select(
        "vendor_id",
        "trips",
        col("load").alias("peak_trips"),
        col("ts").alias("peak_ts"),
    )


def slot_peaks(
    trips: DataFrame,
    tasks: int | None = None,
    minutes: int = LOAD_SLOT_MINUTES,
    fleets: list[int] | None = None,
) -> DataFrame:
    """Compute trips started, net load change and peak load increase per vendor and time slot.

    Deduplication and the running count share one shuffle, with one row per trip, or two if the trip
    ends in another slot. Slots of 15 ``minutes`` split even a single day of one fleet into 96
    groups. If ``fleets`` is given, every other vendor gets a single slot with a null day. By
    default, ``tasks`` scales with the trip count to keep memory per task bounded.
    """
    keys = ["vendor_id", "day", "slot"]
    is_fleet = lit(True) if fleets is None else col("vendor_id").isin(fleets)
    event_slot = _assign_time_slot("ts", minutes)
    other_end_slot = _assign_time_slot("other_end", minutes)
    day, slot = (when(is_fleet, column) for column in event_slot)
    spans_slots = is_fleet & (struct(*event_slot) != struct(*other_end_slot))
    is_pickup = col("ts") < col("other_end")
    # With no fleets the slot is constant, and Spark cannot reuse a shuffle keyed on a constant.
    partition_keys = ["vendor_id"] if fleets == [] else ["vendor_id", day, slot]
    unpivot_expr = "stack(2, pickup_ts, dropoff_ts, dropoff_ts, pickup_ts)"
    endpoints = (
        _filter_valid_rides(trips)
        .selectExpr("vendor_id", f"{unpivot_expr} AS (ts, other_end)")
        .filter(is_pickup | spans_slots)
        .repartition(
            tasks or _estimate_task_count(_count_rides(trips)), *partition_keys
        )
        .withColumns({"day": day, "slot": slot})
        .distinct()
    )
    endpoint_event = col("ts"), when(is_pickup, 1).otherwise(-1)
    dropoff_in_slot = when(~spans_slots, col("other_end")), lit(-1)
    events = (
        endpoints.select(
            *keys,
            stack(lit(2), *endpoint_event, *dropoff_in_slot).alias("ts", "change"),
        )
        .filter(isnotnull("ts"))
        .withColumn("trips", (col("change") > 0).cast("long"))
    )
    # A range frame applies all pickups and drop-offs with the same timestamp together.
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("ts")
        .rangeBetween(Window.unboundedPreceding, 0)
    )
    return _find_earliest_peak(
        events.withColumn("load", F.sum("change").over(running_window)), *keys
    )


def _filter_valid_rides(trips: DataFrame) -> DataFrame:
    """Return trips with a non-null vendor and a positive duration."""
    return trips.filter(isnotnull("vendor_id") & (col("pickup_ts") < col("dropoff_ts")))


def _count_rides(trips: DataFrame) -> DataFrame:
    """Count rides per vendor and, in rows with a null vendor, per 15-minute slot."""
    pickups = _filter_valid_rides(trips).select(
        "vendor_id", *_assign_time_slot("pickup_ts", LOAD_SLOT_MINUTES)
    )
    return pickups.groupingSets(
        [["vendor_id"], ["day", "slot"]], *pickups.columns
    ).count()


def _estimate_task_count(ride_counts: DataFrame) -> int:
    """Estimate the task count from the output of ``_count_rides``, at two events per ride."""
    (total_rides,) = (
        ride_counts.filter(isnull("vendor_id")).agg(sum_or_zero("count")).first()
    )
    return get_partition_count(ride_counts.sparkSession, 2 * total_rides)


def _choose_slot_width(
    ride_counts: DataFrame, tasks: int
) -> tuple[int, list[int] | None]:
    """Return the widest slot, in minutes, that avoids task skew, and the vendors to split by slot."""
    slot_counts = ride_counts.filter(isnull("vendor_id"))
    total_rides, max_slot_rides = slot_counts.agg(
        F.sum("count"), F.max("count")
    ).first()
    if not total_rides:
        return LOAD_SLOT_MINUTES, None
    target_group_size = total_rides // (tasks * TASK_GROUPS)
    large_vendors = ride_counts.filter(
        isnotnull("vendor_id") & (col("count") > target_group_size)
    )
    fleets = [row.vendor_id for row in large_vendors.head(MOST_FLEETS + 1)]
    minutes = LOAD_SLOT_MINUTES * max(1, target_group_size // max_slot_rides)
    return minutes, fleets if len(fleets) <= MOST_FLEETS else None


def _assign_time_slot(time: str, minutes: int) -> tuple[Column, Column]:
    """Bucket a timestamp column into a ``day`` and a ``slot`` of width ``minutes`` in that day."""
    slot = integer_divide(hour(time) * 60 + minute(time), minutes)
    return col(time).cast("date").alias("day"), slot.alias("slot")


def _find_earliest_peak(loads: DataFrame, *keys: str) -> DataFrame:
    """Return each group's trip count, net change, peak ``load`` and earliest ``ts`` at that peak."""
    peak = F.min(struct((-col("load")).alias("depth"), "ts"))
    return loads.groupBy(*keys).agg(
        *build_sum_columns("trips", "change"),
        (-peak["depth"]).alias("load"),
        peak["ts"].alias("ts"),
    )


def build_shift_fragments(
    trips: DataFrame, gap_minutes: int = SHIFT_GAP_MINUTES
) -> DataFrame:
    """Pre-aggregate trips by vendor and time slot for ``merge_shift_fragments``.

    A slot is no longer than the inactivity gap that ends a shift, so its trips always belong to the
    same shift. Rows per vendor are therefore bounded by the number of slots, not by trip volume.
    """
    is_moving = has_positive_distance()
    return (
        trips.dropna(subset=["vendor_id", "pickup_ts"])
        .groupBy("vendor_id", *_assign_time_slot("pickup_ts", gap_minutes))
        .agg(
            F.min("pickup_ts").alias("first_pickup_ts"),
            F.max("pickup_ts").alias("last_pickup_ts"),
            count("*").alias("trips"),
            F.sum(when(is_moving, total_amount_cents())).alias("cents"),
            F.sum(when(is_moving, distance_centimiles())).alias("centimiles"),
        )
        .drop("slot")
    )


def merge_shift_fragments(
    fragments: DataFrame, gap_minutes: int = SHIFT_GAP_MINUTES, by: Sequence[str] = ()
) -> DataFrame:
    """Merge fragments at most ``gap_minutes`` apart into shifts, per vendor and ``by`` columns."""
    vendor_window = Window.partitionBy("vendor_id", *by).orderBy(
        "first_pickup_ts", "last_pickup_ts"
    )
    previous_pickup = F.max("last_pickup_ts").over(
        vendor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_shift = col("first_pickup_ts") - previous_pickup > lit(
        timedelta(minutes=gap_minutes)
    )
    with_shift_ids = fragments.withColumn("starts", is_new_shift).withColumn(
        "shift", count_if("starts").over(vendor_window)
    )
    shifts = with_shift_ids.groupBy("vendor_id", *by, "shift").agg(
        F.min("first_pickup_ts").alias("first_pickup_ts"),
        F.max("last_pickup_ts").alias("last_pickup_ts"),
        *build_sum_columns("trips", "cents", "centimiles"),
    )
    return shifts.drop("shift")


def compute_shift_earnings(shifts: DataFrame) -> DataFrame:
    """Replace each shift's amount and distance sums with its moving trips' earnings per mile."""
    return shifts.withColumn("average_gains", earnings_per_mile()).drop(
        "cents", "centimiles"
    )


def vendor_shifts(trips: DataFrame, gap_minutes: int = SHIFT_GAP_MINUTES) -> DataFrame:
    """Sessionize each vendor's pickups into shifts, split at gaps longer than ``gap_minutes``."""
    return compute_shift_earnings(
        merge_shift_fragments(build_shift_fragments(trips, gap_minutes), gap_minutes)
    )
