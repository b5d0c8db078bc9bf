"""Tests for reading trip files and text files from disk."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, explode, lit, spark_partition_id, substring_index

from farelex.sources import text_files, trip_files
from farelex.sources.tables import TRIP_TYPES
from farelex.sources.trip_files import TripFileError
from tests.builders import EDGE_TRIPS, collect_multiset, make_df, rows, make_trip


@pytest.fixture
def published(spark):
    trips = make_df(spark, "taxi_trips", EDGE_TRIPS).drop("file_month")
    return trips.withColumnsRenamed(trip_files.SOURCE_COLUMN_NAMES)


def write_parquet_files(folder, dfs_by_month):
    for month, df in dfs_by_month.items():
        df.write.parquet(str(folder / f"{month}.parquet"))
    return {month: folder / f"{month}.parquet" for month in dfs_by_month}


def test_loading_normalizes_schema_drift(spark, published, tmp_path):
    drifted_dfs = {
        1: published.withColumn("VendorId", col("VendorId").cast("int")),
        2: published.select(*reversed(published.columns)),
        3: published.toDF(*(name.upper() for name in published.columns)),
        4: published.withColumn("Payment_type", col("Payment_type").cast("double")),
        5: published.limit(0),
    }
    loaded = trip_files.load_monthly_trips(
        spark, write_parquet_files(tmp_path, drifted_dfs)
    )
    assert loaded.dtypes == list(TRIP_TYPES.items())
    assert collect_multiset(loaded) == Counter(
        (row[0], m, *row[2:]) for row in EDGE_TRIPS for m in range(1, 5)
    )


def test_loading_by_month_label_preserves_extra_columns(spark, published, tmp_path):
    dfs_by_month = {
        "may": published.withColumn("Airport.Fee", lit(1.25)).drop(
            "store_and_fwd_flag"
        ),
        "june": published,
    }
    loaded = trip_files.load_monthly_trips(
        spark, write_parquet_files(tmp_path, dfs_by_month)
    )
    assert set(
        collect_multiset(loaded, "file_month", "store_and_fwd_flag", "`airport.fee`")
    ) == {
        ("may", None, 1.25),
        ("june", "N", None),
    }


def test_errors_identify_file_and_column(spark, published, tmp_path):
    with pytest.raises(TripFileError, match="absent.parquet"):
        trip_files.load_monthly_trips(spark, {1: tmp_path / "absent.parquet"})
    with pytest.raises(TripFileError, match="7.parquet lacks .*PULocationID"):
        trip_files.load_monthly_trips(
            spark, write_parquet_files(tmp_path, {7: published.drop("PULocationID")})
        )
    with pytest.raises(TripFileError, match="more than one column for vendor_id"):
        trip_files.conform_trips(published.withColumn("vendor_id", lit(1)))
    with pytest.raises(TripFileError, match="file_month"):
        trip_files.union_deliveries(published, published)
    with pytest.raises(ValueError, match="all by label"):
        trip_files.load_monthly_trips(spark, {1: "a", "june": "b"})


def test_codes_not_representable_as_long_become_null(spark):
    codes = explode(lit([2.0, 2.5, 2.0**63, float("nan"), -(2.0**63)]))
    trips = make_df(spark, "taxi_trips", [make_trip()]).withColumn(
        "payment_type", codes
    )
    conformed = trip_files.conform_trips(trips)
    assert rows(conformed, "payment_type") == list(zip([2, None, None, None, -(2**63)]))


def test_files_and_uploads_split_lines_identically(spark, tmp_path):
    cases = {
        "unix": ("a\n\n b \n", ["a", "", " b "]),
        "windows": ("\ufeffa\r\n\r\n b \r\n", ["a", "", " b "]),
        "classic": ("a\r\r b ", ["a", "", " b "]),
        "mixed": ("\ufeff\ufeffa\n\r\u2028é", ["\ufeffa", "", "\u2028é"]),
        "empty": ("", []),
        "marked": ("\ufeff", []),
    }
    for name, (text, _) in cases.items():
        (tmp_path / name).write_bytes(text.encode())
    expected = Counter(
        (name, n, line)
        for name, (_, lines) in cases.items()
        for n, line in enumerate(lines, 1)
    )
    from_files = text_files.read_numbered_lines(spark, tmp_path)
    assert (
        collect_multiset(
            from_files.withColumn("file", substring_index("file", "/", -1))
        )
        == expected
    )
    uploads = [(name, text) for name, (text, _) in cases.items()] + [("missing", None)]
    from_table = text_files.split_lines(
        make_df(spark, "file string, raw_text string", uploads)
    )
    assert collect_multiset(from_table) == expected


def test_line_numbers_are_consecutive_across_partitions(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "1000")
    (tmp_path / "long.txt").write_bytes(
        "".join(f"{n}\r\n" for n in range(1, 3001)).encode()
    )
    lines = text_files.read_numbered_lines(spark, tmp_path / "long.txt")
    assert lines.select(spark_partition_id()).distinct().count() > 10
    assert collect_multiset(lines, "line_no", "line") == Counter(
        (n, str(n)) for n in range(1, 3001)
    )


def test_recursive_read_skips_hidden_and_metadata_files(spark, tmp_path):
    for name in (
        "a.txt",
        "sub/deep/b.txt",
        "year=2022/c.txt",
        "_SUCCESS",
        ".hidden/d.txt",
    ):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(name)
    expected = Counter(zip(["a.txt", "sub/deep/b.txt", "year=2022/c.txt"]))
    assert collect_multiset(text_files.read_lines(spark, tmp_path)) == expected
    assert (
        collect_multiset(text_files.read_numbered_lines(spark, tmp_path), "line")
        == expected
    )
