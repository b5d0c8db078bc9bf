"""Shared input loaders and SQL fragments for the queries."""

from pyspark.sql import DataFrame, SparkSession

from farelex.operators.checkpoints import new_scratch_path
from farelex.sources.store import TableStore
from farelex.sources.tables import read_table, get_table_path
from farelex.sources.trip_files import union_deliveries
from farelex.sources.word_lists import WordLists
from farelex.text.lexicon import Lemmatizer
from farelex.trips.cleaning import clean_trips
from farelex.trips.totals import compute_trip_totals


def create_scratch_store(spark: SparkSession, purpose: str) -> TableStore:
    """Create an empty store for intermediate tables in the session's shared directory."""
    return TableStore(spark, new_scratch_path(spark, purpose))


def load_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw trips as originally published."""
    return read_table(spark, data_dir, "taxi_trips")


def load_raw_reissues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reissued trip files in their source schema."""
    return spark.read.parquet(get_table_path(data_dir, "trip_reissues"))


def load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the original and reissued monthly files into a common schema."""
    return union_deliveries(
        load_raw_trips(spark, data_dir), load_raw_reissues(spark, data_dir)
    )


def load_cleaned_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the originally published trips."""
    return clean_trips(load_raw_trips(spark, data_dir))


def load_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned trips and aggregate them by vendor and month."""
    return compute_trip_totals(load_cleaned_trips(spark, data_dir))


def load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus lines."""
    return read_table(spark, data_dir, "text_lines")


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the text files uploaded after the initial corpus."""
    return read_table(spark, data_dir, "text_uploads")


def lemmatizer(spark: SparkSession, data_dir: str) -> Lemmatizer:
    """Build a lemmatizer from the word lists in ``data_dir``."""
    return Lemmatizer.of(WordLists.read(spark, data_dir))


def load_corpus(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Lemmatizer]:
    """Return the corpus lines and lemmatizer, the inputs to most text functions."""
    return load_lines(spark, data_dir), lemmatizer(spark, data_dir)


REPORT_COLUMNS_SQL = """vendor_id, file_month, pickup_ts, dropoff_ts, trip_distance,
    pu_location_id, do_location_id, payment_type, total_amount"""

AMOUNT_SQL = "total_amount::DECIMAL(18, 2)"
DISTANCE_SQL = "trip_distance::DECIMAL(18, 2)"
PER_MILE_SQL = f"(sum({AMOUNT_SQL}) * 100)::BIGINT / nullif((sum({DISTANCE_SQL}) * 100)::BIGINT, 0)"
SUMS_SQL = (
    f"sum({AMOUNT_SQL})::DOUBLE AS gains, sum({DISTANCE_SQL})::DOUBLE AS distance"
)
EARNINGS_SQL = f"{SUMS_SQL}, {PER_MILE_SQL} AS average_gains"
IS_CANCELED_SQL = (
    "pickup_ts = dropoff_ts AND trip_distance = 0 AND pu_location_id = do_location_id"
)
CANCELED_COUNT_SQL = f"count(*) FILTER ({IS_CANCELED_SQL})"

CLEANED_TRIPS_TEMPLATE = """
SELECT * REPLACE (
    if(payment_type = 0, 2, payment_type) AS payment_type,
    if(payment_type = 3, 0, abs(total_amount)) AS total_amount,
    if(pickup_ts > dropoff_ts, dropoff_ts, pickup_ts) AS pickup_ts,
    if(pickup_ts > dropoff_ts, pickup_ts, dropoff_ts) AS dropoff_ts,
    if(pickup_ts = dropoff_ts, 0, trip_distance) AS trip_distance,
    if(pickup_ts = dropoff_ts, pu_location_id, do_location_id) AS do_location_id)
FROM ({trips})
"""
CLEANED_TRIPS_SQL = CLEANED_TRIPS_TEMPLATE.format(trips="FROM taxi_trips")

CONFORMED_REISSUES_SQL = """
SELECT vendorid AS vendor_id, file_month, tpep_pickup_datetime AS pickup_ts,
    tpep_dropoff_datetime AS dropoff_ts, trip_distance, pulocationid AS pu_location_id,
    dolocationid AS do_location_id,
    if(payment_type = floor(payment_type), try_cast(payment_type AS BIGINT), NULL) AS payment_type,
    total_amount, fare_amount, tip_amount, passenger_count::BIGINT AS passenger_count,
    airport_fee, issue_no
FROM trip_reissues
"""

DELIVERIES_SQL = f"""
SELECT *, NULL::DOUBLE AS airport_fee, 0 AS issue_no FROM taxi_trips
UNION ALL BY NAME ({CONFORMED_REISSUES_SQL})
"""
