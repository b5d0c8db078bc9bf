"""Vendor report jobs: five reports, each with and without the card surcharge."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from farelex.functions.amounts import Number
from farelex.functions.trips import SURCHARGE_RATE
from farelex.operators.checkpoints import checkpoint
from farelex.operators.concurrency import run_concurrently
from farelex.operators.frames import union_all
from farelex.sources.store import Table, TableStore
from farelex.sources.trip_files import load_monthly_trips
from farelex.trips.cleaning import clean_trips
from farelex.trips.cohort import average_canceled_trips, canceled_trips_per_month
from farelex.trips.earnings import earnings_per_month, vendor_rankings
from farelex.trips.surcharge import BASE, SURCHARGED, compute_surcharge_totals

MONTHS = range(1, 13)

# The primary metric column of each report.
REPORT_METRICS = {
    "earnings_per_month": "average_gains",
    "canceled_trips_per_month": "canceled_trips",
    "average_canceled_trips": "avg_canceled_trips",
    "vendor_ranking_year": "average_gains",
    "vendor_ranking_month": "average_gains",
}

SCENARIOS = (BASE, SURCHARGED)


class Reports(Mapping[tuple[str, str], DataFrame]):
    """The ten reports keyed by ``(scenario, report)``, each complete and with its own sort order."""

    def __init__(self, by_name: Mapping[str, DataFrame]):
        self.by_name = by_name

    def __getitem__(self, key: tuple[str, str]) -> DataFrame:
        scenario, name = key
        if scenario not in SCENARIOS:
            raise KeyError(scenario)
        return self.by_name[name].filter(col("scenario") == scenario).drop("scenario")

    def __iter__(self) -> Iterator[tuple[str, str]]:
        return product(SCENARIOS, self.by_name)

    def __len__(self) -> int:
        return len(SCENARIOS) * len(self.by_name)

    def stacked(self) -> DataFrame:
        """Union all reports in long format: scenario, report, vendor, month, ``value``, ``rank``."""
        combined_df = union_all(
            self.by_name[name].selectExpr(
                "*", f"'{name}' AS report", f"double({metric_col}) AS value"
            )
            for name, metric_col in REPORT_METRICS.items()
        )
        month_col = (
            "month_label" if "month_label" in combined_df.columns else "file_month"
        )
        return combined_df.select(
            "scenario", "report", "vendor_id", month_col, "value", "rank"
        )

    def save(self, store: TableStore) -> None:
        """Publish all reports in a single commit, as tables named ``SCENARIO_REPORT``."""
        with store.update():
            for (scenario, name), report in self.items():
                store.replace(Table(f"{scenario}_{name}"), report)


def build_yearly_reports(
    spark: SparkSession, paths: Sequence[str], rate: Number = SURCHARGE_RATE
) -> Reports:
    """Load and clean twelve monthly trip files, given in calendar order, and build the reports."""
    if len(paths) != len(MONTHS):
        raise ValueError(f"A year has twelve monthly files, got {len(paths)}")
    return build_vendor_reports(
        clean_trips(load_monthly_trips(spark, dict(zip(MONTHS, paths)))), rate
    )


def build_preview_reports(
    spark: SparkSession, paths: Mapping[str, str], rate: Number = SURCHARGE_RATE
) -> Reports:
    """Build the reports from a few uncleaned trip files, with their labels in ``month_label``."""
    reports = build_vendor_reports(load_monthly_trips(spark, paths), rate).by_name
    rename_map = {"file_month": "month_label"}
    return Reports(
        {name: df.withColumnsRenamed(rename_map) for name, df in reports.items()}
    )


def build_vendor_reports(trips: DataFrame, rate: Number = SURCHARGE_RATE) -> Reports:
    """Build all reports from a single scan of the trips.

    Both scenarios are computed together from the vendor-month totals, each with its own cohort.
    """
    group_cols = ["scenario"]
    totals = checkpoint(compute_surcharge_totals(trips, rate))
    cancellations, rankings = run_concurrently(
        trips.sparkSession,
        [
            partial(canceled_trips_per_month, totals, group_cols),
            partial(vendor_rankings, totals, group_cols),
        ],
    )
    return Reports(
        {
            "earnings_per_month": earnings_per_month(totals, group_cols),
            "canceled_trips_per_month": cancellations,
            "average_canceled_trips": average_canceled_trips(cancellations, group_cols),
            "vendor_ranking_year": rankings.filter(isnull("file_month")).drop(
                "file_month"
            ),
            "vendor_ranking_month": rankings.filter(isnotnull("file_month")),
        }
    )
