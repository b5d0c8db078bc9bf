"""Read monthly trip files, handling schema drift in column names, order and types."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import FractionalType, StructField

from farelex.operators.concurrency import run_concurrently
from farelex.operators.frames import union_all
from farelex.sources.tables import REPORT_COLUMNS, TRIP_TYPES

# Source names of the columns that the reports require. Matching is case-insensitive.
SOURCE_COLUMN_NAMES = {
    "vendor_id": "VendorId",
    "pickup_ts": "tpep_pickup_datetime",
    "dropoff_ts": "tpep_dropoff_datetime",
    "trip_distance": "Trip_distance",
    "pu_location_id": "PULocationID",
    "do_location_id": "DOLocationID",
    "payment_type": "Payment_type",
    "total_amount": "Total_amount",
}

FIRST_ISSUE = 0

IssuesByMonth = Mapping[int, int]


class TripFileError(ValueError):
    """Raised when a trip file is missing, or has missing or ambiguous columns."""


def rename_columns(raw: DataFrame) -> DataFrame:
    """Rename known source columns to their standard names and lowercase all other names."""
    name_map = {
        source_name.lower(): name for name, source_name in SOURCE_COLUMN_NAMES.items()
    }
    return raw.toDF(*(name_map.get(name.lower(), name.lower()) for name in raw.columns))


def conform_trips(raw: DataFrame, source: str = "the trip table") -> DataFrame:
    """Conform trips to the standard column names and types. Unknown columns pass through."""
    trips = rename_columns(raw)
    names = trips.columns
    missing = [
        source_name
        for name, source_name in SOURCE_COLUMN_NAMES.items()
        if name not in names
    ]
    if missing:
        raise TripFileError(f"{source} lacks the column(s) {', '.join(missing)}")
    duplicates = sorted({name for name in names if names.count(name) > 1})
    if duplicates:
        raise TripFileError(
            f"{source} has more than one column for {', '.join(duplicates)}"
        )
    casts = {
        field.name: _cast_losslessly(field, TRIP_TYPES[field.name])
        for field in trips.schema
        if field.name in TRIP_TYPES
        and field.dataType.simpleString() != TRIP_TYPES[field.name]
    }
    return trips.withColumns(casts) if casts else trips


def reorder_columns(trips: DataFrame) -> DataFrame:
    """Put the standard columns first, in schema order."""
    names = trips.columns
    standard = [name for name in TRIP_TYPES if name in names]
    return trips.select(
        *standard, *(f"`{name}`" for name in names if name not in standard)
    )


def select_report_columns(trips: DataFrame) -> DataFrame:
    """Select the columns used by the reports."""
    return trips.select(*REPORT_COLUMNS)


def tag_month(trips: DataFrame, tag: int | str) -> DataFrame:
    """Set ``file_month`` to the given month number or label, regardless of trip timestamps."""
    return trips.withColumn("file_month", lit(tag))


def tag_issue(trips: DataFrame, issue_no: int = FIRST_ISSUE) -> DataFrame:
    """Set ``issue_no``, the version of the monthly file, on every trip."""
    return trips.withColumn("issue_no", lit(issue_no))


def read_trip_file(spark: SparkSession, path: str) -> DataFrame:
    """Read one Parquet file or directory of trips with its own schema, and conform it."""
    try:
        raw = spark.read.parquet(str(path))
    except AnalysisException as error:
        raise TripFileError(
            f"Cannot read the trip file {path}: {error.getMessage()}"
        ) from error
    return conform_trips(raw, f"The trip file {path}")


def read_trip_files(spark: SparkSession, paths: Iterable[str]) -> list[DataFrame]:
    """Read each file separately, because a single read cannot merge conflicting column types."""
    return run_concurrently(
        spark, (partial(read_trip_file, spark, path) for path in paths)
    )


def load_monthly_trips(
    spark: SparkSession, paths: Mapping[int | str, str]
) -> DataFrame:
    """Load trip files, keyed either by month number or by month label, into one DataFrame."""
    if len({type(tag) for tag in paths}) != 1:
        raise ValueError(
            "Give at least one file, and tag all files by number or all by label"
        )
    monthly_dfs = map(tag_month, read_trip_files(spark, paths.values()), paths)
    return reorder_columns(union_all(monthly_dfs))


def union_deliveries(first_issue: DataFrame, reissues: DataFrame) -> DataFrame:
    """Union the original and reissued trips, distinguished by ``issue_no``."""
    original = tag_issue(conform_trips(first_issue, "The first issue"))
    reissued = conform_trips(reissues, "The table of reissues")
    for trips in (original, reissued):
        missing = sorted({"file_month", "issue_no"} - set(trips.columns))
        if missing:
            raise TripFileError(
                f"Delivered trips lack the column(s) {', '.join(missing)}"
            )
    return reorder_columns(union_all([reissued, original]))


def get_latest_issues(deliveries: DataFrame) -> IssuesByMonth:
    """Return the highest ``issue_no`` for each month."""
    return dict(deliveries.groupBy("file_month").agg(F.max("issue_no")).collect())


def build_issue_filter(issues: IssuesByMonth) -> Column:
    """Build a filter for the given issue of each month. Supports Parquet predicate pushdown."""
    conditions = (
        (col("issue_no") == issue)
        & col("file_month").isin([month for month in issues if issues[month] == issue])
        for issue in set(issues.values())
    )
    return reduce(or_, conditions, lit(False))


@dataclass(frozen=True)
class Delivery:
    """Complete monthly files: the latest issue of each month and a loader for selected issues."""

    issues: IssuesByMonth
    load: Callable[[IssuesByMonth], DataFrame]

    @classmethod
    def of_table(cls, trips: DataFrame) -> "Delivery":
        """Create a delivery from a table with one complete file per ``(file_month, issue_no)``."""
        return cls(
            get_latest_issues(trips),
            lambda issues: trips.filter(build_issue_filter(issues)),
        )

    @classmethod
    def of_files(
        cls, spark: SparkSession, paths: Mapping[tuple[int, int], str]
    ) -> "Delivery":
        """Create a delivery from paths keyed by ``(month, issue_no)``. Files are opened lazily."""
        if not paths:
            raise ValueError("Give at least one file")

        def load(issues: IssuesByMonth) -> DataFrame:
            file_dfs = read_trip_files(spark, (paths[key] for key in issues.items()))
            monthly_dfs = map(tag_month, file_dfs, issues)
            return reorder_columns(
                union_all(map(tag_issue, monthly_dfs, issues.values()))
            )

        return cls(dict(sorted(paths)), load)


def _cast_losslessly(field: StructField, target_type: str) -> Column:
    """Cast a column to ``target_type``, returning null for values that it cannot represent."""
    value = col(field.name)
    converted = value.try_cast(target_type)
    if isinstance(field.dataType, FractionalType) and target_type in ("int", "bigint"):
        return when((value == converted) & (value < 2.0**63), converted)
    return converted
