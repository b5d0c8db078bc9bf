"""Schemas and readers for input tables, each stored as a ``NAME.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

TRIP_TYPES = {
    "vendor_id": "bigint",
    "file_month": "int",
    "pickup_ts": "timestamp_ntz",
    "dropoff_ts": "timestamp_ntz",
    "trip_distance": "double",
    "pu_location_id": "bigint",
    "do_location_id": "bigint",
    "payment_type": "bigint",
    "total_amount": "double",
    "fare_amount": "double",
    "tip_amount": "double",
    "passenger_count": "bigint",
    "store_and_fwd_flag": "string",
}

# Columns used by the reports.
REPORT_COLUMNS = (
    "vendor_id",
    "file_month",
    "pickup_ts",
    "dropoff_ts",
    "trip_distance",
    "pu_location_id",
    "do_location_id",
    "payment_type",
    "total_amount",
)

SCHEMAS = {
    "taxi_trips": ", ".join(f"{name} {dtype}" for name, dtype in TRIP_TYPES.items()),
    "text_lines": "work_id bigint, line_no bigint, line string",
    "text_uploads": "upload_id bigint, work_id bigint, uploaded_at timestamp_ntz, raw_text string",
    "documents": "doc_id bigint, text string",
    "stop_words": "word string",
    "lexicon": "lemma string, pos string, sense_type string",
    "irregular_forms": "form string, pos string, lemma string",
    "suffix_rules": "pos string, rule_order int, suffix string, replacement string",
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table listed in ``SCHEMAS``. The explicit schema avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def stream_table(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files arriving in ``input_dir``, using the schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)
