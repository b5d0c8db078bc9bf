"""Forecast a month's hourly pickups per zone from the preceding months."""

import calendar
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    format_string,
    isnotnull,
    lit,
    sequence,
)

from farelex.models.fitting import Correction
from farelex.operators.checkpoints import checkpoint

# Model factors in fitting order, each with its prior strength: the number of expected pickups at
# which the data and the prior have equal weight.
PRIOR_PICKUPS = {"hour_of_day": 20.0, "hour_of_week": 100.0, "zone_hour": 30.0}


def forecast_zone_demand(trips: DataFrame, year: int, month: int = 12) -> DataFrame:
    """Return actual ``pickups`` and their ``forecast`` for each known zone and hour of ``month``.

    The forecast is the zone's mean rate multiplied by factors for hour of day, hour of week and the
    zone's own daily seasonality. Training uses only trips whose pickup time and ``file_month`` both
    fall in the earlier months of ``year``.
    """
    if not 2 <= month <= 12:
        raise ValueError(f"month must be from 2 to 12, got {month}")
    pickup_date = col("pickup_ts").cast("date")
    year_start = date(year, 1, 1)
    month_start = date(year, month, 1)
    training_days = [
        year_start + timedelta(days) for days in range((month_start - year_start).days)
    ]
    first_hour = 24 * len(training_days)
    num_hours = 24 * calendar.monthrange(year, month)[1]

    hour = 24 * datediff(pickup_date, lit(year_start)).cast("long") + F.hour(
        "pickup_ts"
    )
    is_training = (hour < first_hour) & (col("file_month") < month)
    counts = checkpoint(
        trips.filter(
            isnotnull("pu_location_id") & hour.between(0, first_hour + num_hours - 1)
        )
        .groupBy("pu_location_id", hour.alias("hour"))
        .agg(count("*").alias("pickups"), count_if(is_training).alias("learned"))
    )
    zones = counts.groupBy("pu_location_id").agg(
        (F.sum("learned") / first_hour).alias("estimate")
    )
    zones = zones.filter(col("estimate") > 0)

    training_counts = counts.groupBy(
        "pu_location_id", (col("hour") % 168).alias("hour")
    ).agg(F.sum("learned").alias("learned"))
    week_grid = checkpoint(
        _build_zone_hour_grid(zones, 0, 168).join(
            training_counts, ["pu_location_id", "hour"], "left"
        )
    )
    forecast = _build_zone_hour_grid(zones, first_hour, num_hours)
    training_weeks = ceil((first_hour - col("hour")) / 168)
    for factor, prior in PRIOR_PICKUPS.items():
        observed = coalesce("learned", lit(0))
        estimated = col("estimate") * training_weeks
        correction = Correction.fit(week_grid, factor, observed, estimated, prior)
        week_grid = correction.apply(week_grid)
        forecast = correction.apply(forecast)

    year_start_ts = lit(year_start).cast("timestamp_ntz")
    return forecast.join(counts, ["pu_location_id", "hour"], "left").select(
        "pu_location_id",
        (year_start_ts + col("hour") * lit(timedelta(hours=1))).alias("hour_start"),
        coalesce("pickups", lit(0)).alias("pickups"),
        col("estimate").alias("forecast"),
    )


def _build_zone_hour_grid(
    zones: DataFrame, first_hour: int, num_hours: int
) -> DataFrame:
    """Build one row per zone and hour (offset from the start of the year), with the factor keys."""
    hour = col("hour")
    grid = zones.withColumn(
        "hour", explode(sequence(lit(first_hour), lit(first_hour + num_hours - 1)))
    )
    return grid.withColumns(
        {
            "hour_of_day": hour % 24,
            "hour_of_week": hour % 168,
            "zone_hour": format_string("%d at %d", "pu_location_id", hour % 24),
        }
    )
