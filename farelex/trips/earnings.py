"""Earnings per mile by vendor: monthly metrics, rankings, trends and subtotals.

Earnings per mile is always a ratio of sums, never a mean of per-trip ratios. Null vendor IDs
count as one vendor. Unless noted otherwise, the functions take vendor-month totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, desc_nulls_last, grouping

from farelex.functions.amounts import earnings_per_mile
from farelex.functions.trips import has_positive_distance
from farelex.operators.checkpoints import checkpoint
from farelex.operators.frames import union_all, with_global_aggregate
from farelex.operators.ranking import add_rank, get_top_k, get_top_k_per_group
from farelex.trips.totals import (
    VENDOR_MONTH_KEYS,
    build_earnings_columns,
    select_moving_totals,
    build_sum_columns,
    compute_trip_totals,
    compute_yearly_totals,
)


def earnings_per_month(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute earnings per mile of trips with a positive distance, ordered by vendor and month."""
    earnings = select_moving_totals(totals).select(
        *by, *VENDOR_MONTH_KEYS, *build_earnings_columns()
    )
    return earnings.orderBy(*VENDOR_MONTH_KEYS)


def vendor_ranking_year(totals: DataFrame) -> DataFrame:
    """Rank vendors by yearly earnings per mile over all trips, regardless of distance."""
    return add_rank(_compute_yearly_earnings(totals), _order_by_earnings_desc())


def vendor_ranking_month(totals: DataFrame) -> DataFrame:
    """Rank vendors within each month by earnings per mile over all trips."""
    return add_rank(
        _select_monthly_earnings(totals),
        _order_by_earnings_desc(),
        within=["file_month"],
    )


def vendor_rankings(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute yearly and monthly rankings in one sort; ``file_month`` is null in yearly rows.

    ``totals`` is read twice and should be checkpointed.
    """
    period_earnings = union_all(
        [_select_monthly_earnings(totals, by), _compute_yearly_earnings(totals, by)]
    )
    return add_rank(
        period_earnings, _order_by_earnings_desc(), within=[*by, "file_month"]
    )


def get_top_distance_vendors_yearly(totals: DataFrame, k: int = 10) -> DataFrame:
    """Return earnings per mile for the top ``k`` vendors by yearly distance."""
    return get_top_k(_compute_yearly_earnings(totals), k, _order_by_distance_desc())


def get_top_distance_vendors_monthly(totals: DataFrame, k: int = 10) -> DataFrame:
    """Return earnings per mile for the top ``k`` vendors by distance in each month."""
    return get_top_k_per_group(
        _select_monthly_earnings(totals),
        k,
        _order_by_distance_desc(),
        within=["file_month"],
    )


def compute_vendor_month_trend(totals: DataFrame) -> DataFrame:
    """Compare monthly earnings per mile with previous-month, all-vendor and year-to-date values."""
    monthly_totals = checkpoint(
        select_moving_totals(totals).select(*VENDOR_MONTH_KEYS, "cents", "centimiles")
    )
    vendor_window = Window.partitionBy("vendor_id").orderBy("file_month")
    cents = F.sum("cents")
    centimiles = F.sum("centimiles")

    def compute_window_earnings(start: int, end: int) -> Column:
        frame = vendor_window.rangeBetween(start, end)
        return earnings_per_mile(cents.over(frame), centimiles.over(frame))

    market_average = earnings_per_mile(cents, centimiles)
    return with_global_aggregate(
        monthly_totals, "month_average_gains", market_average, within=["file_month"]
    ).select(
        *VENDOR_MONTH_KEYS,
        earnings_per_mile().alias("average_gains"),
        compute_window_earnings(-1, -1).alias("previous_average_gains"),
        "month_average_gains",
        compute_window_earnings(Window.unboundedPreceding, 0).alias(
            "ytd_average_gains"
        ),
    )


def compute_earnings_subtotals(trips: DataFrame) -> DataFrame:
    """Compute earnings of moving trips for every grouping set of vendor, month and payment type.

    The cube runs on pre-aggregated totals to avoid expanding each trip once per grouping set. The
    ``by_`` flags distinguish a rolled-up column from a null in the data.
    """
    grouping_flags = {
        "vendor_id": "by_vendor",
        "file_month": "by_month",
        "payment_type": "by_payment",
    }
    base_totals = compute_trip_totals(
        trips.filter(has_positive_distance()), list(grouping_flags)
    )
    subtotals = base_totals.cube(*grouping_flags).agg(
        *((grouping(key) == 0).alias(flag) for key, flag in grouping_flags.items()),
        *build_sum_columns("trips", "cents", "centimiles"),
    )
    return subtotals.select(
        *grouping_flags.values(), *grouping_flags, "trips", *build_earnings_columns()
    )


def _compute_yearly_earnings(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return compute_yearly_totals(totals, by).select(
        *by, "vendor_id", *build_earnings_columns()
    )


def _select_monthly_earnings(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return totals.select(*by, *VENDOR_MONTH_KEYS, *build_earnings_columns())


def _order_by_earnings_desc() -> list[Column]:
    return [desc_nulls_last("average_gains"), asc_nulls_first("vendor_id")]


def _order_by_distance_desc() -> list[Column]:
    return [desc_nulls_last("distance"), asc_nulls_first("vendor_id")]
