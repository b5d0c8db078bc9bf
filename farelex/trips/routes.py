"""Route and zone reports. A route is an ordered (pickup zone, dropoff zone) pair."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    hour,
    lit,
    try_divide,
    when,
)

from farelex.functions.amounts import (
    Number,
    exact,
    from_hundredths,
    earnings_per_mile,
    sum_or_zero,
)
from farelex.functions.trips import (
    distance_centimiles,
    total_amount_cents,
    has_route,
    is_canceled,
    has_positive_distance,
    has_distance_and_amount,
)
from farelex.operators.checkpoints import checkpoint
from farelex.operators.frames import global_aggregate, union_all
from farelex.operators.graphs import propagate
from farelex.operators.lookup import Lookup
from farelex.operators.ranking import get_top_k_per_group
from farelex.sources.tables import REPORT_COLUMNS
from farelex.trips.totals import compute_trip_totals

ROUTE_KEYS = ("pu_location_id", "do_location_id")


def get_vendor_top_routes(trips: DataFrame, k: int = 3) -> DataFrame:
    """Return each vendor's top ``k`` routes by revenue, with the all-vendor earnings per mile."""
    valid_trips = trips.filter(has_distance_and_amount() & has_route())
    vendor_route_totals = checkpoint(
        compute_trip_totals(valid_trips, ["vendor_id", *ROUTE_KEYS])
    )
    top_routes = get_top_k_per_group(
        vendor_route_totals, k, [desc("cents"), *ROUTE_KEYS], within=["vendor_id"]
    )
    route_average = earnings_per_mile(F.sum("cents"), F.sum("centimiles"))
    route_benchmarks = vendor_route_totals.groupBy(*ROUTE_KEYS).agg(
        route_average.alias("route_average_gains")
    )
    joined = Lookup(route_benchmarks, ROUTE_KEYS).attach(top_routes)
    return joined.select(
        "vendor_id",
        *ROUTE_KEYS,
        "trips",
        from_hundredths("cents").alias("gains"),
        earnings_per_mile().alias("average_gains"),
        "route_average_gains",
        "rank",
    )


def compute_route_medians(trips: DataFrame) -> DataFrame:
    """Compute ``route_trips`` and twice the exact median distance, in centimiles, per route.

    The median comes from a histogram of the route's distances. The histogram's size is bounded by
    the meter's range rather than the trip count, so high-volume routes do not cause skew.
    """
    histogram = trips.groupBy(
        *ROUTE_KEYS, distance_centimiles().alias("centimiles")
    ).count()
    route_window = Window.partitionBy(*ROUTE_KEYS)
    cumulative_counts = histogram.withColumns(
        {
            "twice_covered": 2
            * F.sum("count").over(route_window.orderBy("centimiles")),
            "total": F.sum("count").over(route_window),
        }
    )
    twice_covered = col("twice_covered")
    total = col("total")
    distance = col("centimiles")
    lower_median = F.min(when(twice_covered >= total, distance))
    upper_median = F.min(when(twice_covered > total, distance))
    return cumulative_counts.groupBy(*ROUTE_KEYS).agg(
        F.sum("count").alias("route_trips"),
        (lower_median + upper_median).alias("twice_median"),
    )


def find_route_distance_outliers(trips: DataFrame, factor: Number = 3) -> DataFrame:
    """Return trips more than ``factor`` times longer or shorter than their route's median."""
    valid_trips = trips.filter(has_positive_distance() & has_route())
    numerator, denominator = exact(factor).as_integer_ratio()
    twice_distance = 2 * distance_centimiles()
    twice_median = col("twice_median")
    is_outlier = (twice_distance * denominator > twice_median * numerator) | (
        twice_distance * numerator < twice_median * denominator
    )
    outliers = (
        Lookup(compute_route_medians(valid_trips), ROUTE_KEYS)
        .attach(valid_trips)
        .filter(is_outlier)
    )
    return outliers.select(
        *REPORT_COLUMNS, "route_trips", (twice_median / 200).alias("route_median")
    )


def find_cancellation_hotspots(trips: DataFrame) -> DataFrame:
    """Aggregate cancellations by pickup zone and hour, with ``lift`` over the overall rate."""
    canceled = is_canceled()
    zone_hour_totals = checkpoint(
        trips.dropna(subset=["pickup_ts", "pu_location_id"])
        .groupBy("pu_location_id", hour("pickup_ts").alias("pickup_hour"))
        .agg(
            count("*").alias("trips"),
            count_if(canceled).alias("canceled_trips"),
            from_hundredths(sum_or_zero(when(canceled, total_amount_cents()))).alias(
                "canceled_amount"
            ),
        )
    )
    rate = try_divide("canceled_trips", "trips")
    overall_rate = global_aggregate(
        zone_hour_totals, try_divide(F.sum("canceled_trips"), F.sum("trips"))
    )
    return zone_hour_totals.withColumns(
        {"rate": rate, "lift": try_divide(rate, overall_rate)}
    )


def compute_zone_expected_earnings(
    trips: DataFrame, chained_trips: int = 10
) -> DataFrame:
    """Compute the expected earnings and distance of consecutive trips starting in each zone.

    Trips form a Markov chain: each is drawn from the departures of the previous dropoff zone. The
    iteration runs over route totals, so the trips are scanned only once.
    """
    routes = checkpoint(
        compute_trip_totals(
            trips.filter(has_distance_and_amount() & has_route()), ROUTE_KEYS
        ).select(
            col("pu_location_id").alias("node"),
            col("do_location_id").alias("neighbour"),
            "trips",
            from_hundredths("cents").alias("gains"),
            from_hundredths("centimiles").alias("distance"),
        )
    )
    expectations = {
        f"expected_{name}": expr(
            f"sum({name} + trips * nvl(expected_{name}, 0)) / sum(trips)"
        )
        for name in ("gains", "distance")
    }
    initial_state = (
        routes.select("node")
        .distinct()
        .withColumns(dict.fromkeys(expectations, lit(0.0)))
    )
    final_state = propagate(routes, initial_state, expectations, chained_trips)
    zones = union_all(
        [
            final_state,
            routes.select("node", "trips"),
            routes.select(col("neighbour").alias("node")),
        ]
    )
    zone_estimates = zones.groupBy(col("node").alias("location_id")).agg(
        sum_or_zero("trips").alias("departures"),
        *(sum_or_zero(name).alias(name) for name in expectations),
    )
    return zone_estimates.withColumn(
        "average_gains", earnings_per_mile("expected_gains", "expected_distance")
    )
