"""Tests that streaming jobs match their batch counterparts across restarts and replayed batches."""

from collections import Counter
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from farelex.cli import TEXT_STREAMS, TRIP_STREAMS
from farelex.plans import inputs
from farelex.sources.tables import stream_table
from farelex.streaming import text, trips
from farelex.text.frequency import compute_tagged_frequencies
from farelex.text.lexicon import Lemmatizer
from farelex.trips.activity import vendor_shifts
from farelex.trips.earnings import earnings_per_month
from farelex.trips.surcharge import apply_card_surcharge
from tests import awkward_data
from tests.builders import (
    make_timestamp,
    collect_multiset,
    make_english_lists,
    rows,
    count_rows_on_disk,
    make_trip,
)

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes input files and runs the job with one file per micro-batch."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_job(job, *batches, table="taxi_trips"):
        for data in batches:
            awkward_data.write_table(
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet", table, data
            )
        job.catch_up(stream_table(spark, str(input_dir), table, files_per_batch=1))
        return job.result()

    return run_job


@pytest.fixture
def deliver_awkward(deliver):
    def run_with_restart(job, table="taxi_trips"):
        data = awkward_data.generate_tables()[table]
        deliver(job, data[0::3], [], table=table)
        return deliver(job, data[1::3], data[2::3], table=table)

    return run_with_restart


def test_clean_trips_are_appended_exactly_once(
    spark, awkward_dir, out, deliver_awkward
):
    expected = apply_card_surcharge(
        inputs.load_cleaned_trips(spark, awkward_dir), into="surcharged_amount"
    )
    assert collect_multiset(
        deliver_awkward(trips.CleanTrips(spark, out))
    ) == collect_multiset(expected)


def test_monthly_earnings_match_batch_report(spark, awkward_dir, out, deliver_awkward):
    expected = earnings_per_month(inputs.load_monthly_totals(spark, awkward_dir))
    assert collect_multiset(
        deliver_awkward(trips.MonthlyEarnings(spark, out)).drop("trips")
    ) == collect_multiset(expected)


def test_shifts_match_batch_report(spark, awkward_dir, out, deliver_awkward):
    expected = vendor_shifts(inputs.load_cleaned_trips(spark, awkward_dir))
    assert collect_multiset(
        deliver_awkward(trips.VendorShifts(spark, out))
    ) == collect_multiset(expected)


def test_word_counts_match_batch_counts(spark, awkward_dir, out, deliver_awkward):
    lines, lemmatizer = inputs.load_corpus(spark, awkward_dir)
    counts = deliver_awkward(text.WordCounts(spark, out, lemmatizer), "text_lines")
    assert collect_multiset(counts) == collect_multiset(
        compute_tagged_frequencies(lines, lemmatizer)
    )


@pytest.mark.parametrize("name", [*TRIP_STREAMS, *TEXT_STREAMS])
def test_empty_input_returns_no_rows_with_same_schema(spark, out, deliver, name):
    job_type, table = TEXT_STREAMS.get(name) or (TRIP_STREAMS[name], "taxi_trips")
    job_args = (
        [Lemmatizer.of(make_english_lists(spark))] if name in TEXT_STREAMS else []
    )
    job = job_type(
        spark, out, *([2022] if job_type is trips.DailyEarnings else job_args)
    )
    empty_result = deliver(job, table=table)
    assert empty_result.collect() == []
    assert (
        empty_result.dtypes
        == deliver(job, awkward_data.generate_tables()[table][:3], table=table).dtypes
    )


@pytest.mark.parametrize("size", [500, 5_000])
@pytest.mark.parametrize(
    "job_type", [trips.MonthlyEarnings, trips.VendorShifts, text.WordCounts]
)
def test_single_row_batch_writes_one_row_regardless_of_state_size(
    spark, out, deliver, job_type, size
):
    job_args, table = [], "taxi_trips"
    history = [
        make_trip(
            n % (size // 5), start=n * MINUTES_PER_DAY, end=n * MINUTES_PER_DAY + 9
        )
        for n in range(size)
    ]
    if job_type is text.WordCounts:
        job_args = [Lemmatizer.of(make_english_lists(spark))]
        table = "text_lines"
        history = [(1, n, f"w{n}") for n in range(size)]
    deliver(job_type(spark, out, *job_args), history, table=table)
    count_before = count_rows_on_disk(out)
    deliver(job_type(spark, out, *job_args), history[:1], table=table)
    assert count_rows_on_disk(out) - count_before == 1


def test_batch_replay_after_failure_before_checkpoint_is_idempotent(
    spark, out, deliver
):
    class FailAfterWriteJob(trips.MonthlyEarnings):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            raise RuntimeError("stopped")

    with pytest.raises(StreamingQueryException, match="stopped"):
        deliver(FailAfterWriteJob(spark, out), [make_trip()])
    assert rows(deliver(trips.MonthlyEarnings(spark, out), [make_trip()])) == [
        (1, 1, 2, 10.0, 2.0, 5.0)
    ]


def test_sink_rejects_stream_with_different_checkpoint(
    spark, out, deliver, monkeypatch
):
    deliver(trips.MonthlyEarnings(spark, out), [make_trip()])
    monkeypatch.setattr("farelex.streaming.base.PROGRESS_FOLDER", "_other_progress")
    with pytest.raises(StreamingQueryException, match="other saved progress"):
        deliver(trips.MonthlyEarnings(spark, out), [make_trip()])


def test_running_query_processes_input_files(spark, out, tmp_path):
    awkward_data.write_table(
        tmp_path / "live" / "first.parquet", "taxi_trips", [make_trip()]
    )
    job = trips.MonthlyEarnings(spark, out)
    query = job.start(
        stream_table(spark, str(tmp_path / "live"), "taxi_trips"), every="1 second"
    )
    try:
        query.processAllAvailable()
        assert rows(job.result(), "trips") == [(1,)]
    finally:
        query.stop()


def test_cohort_membership_updates_when_other_vendors_change_average(
    spark, out, deliver
):
    job = trips.CohortCancellations(spark, out)
    first_batch = [
        make_trip(1, amount=6.0),
        make_trip(1, end=0),
        make_trip(2, amount=4.0),
        make_trip(2, month=3, end=0),
    ]
    assert rows(deliver(job, first_batch)) == [(1, 1, 1)]
    assert sorted(rows(deliver(job, [make_trip(3, amount=0.5)]))) == [
        (1, 1, 1),
        (2, 3, 1),
    ]
    assert rows(deliver(job, [make_trip(4, amount=90.0)])) == []


def test_late_arriving_trip_merges_two_shifts(spark, out, deliver):
    job = trips.VendorShifts(spark, out)
    assert (
        deliver(job, [make_trip(start=0), make_trip(start=120, end=130)]).count() == 2
    )
    assert rows(deliver(job, [make_trip(start=60, end=70)])) == [
        (1, make_timestamp(0), make_timestamp(120), 3, 5.0)
    ]


def test_shift_can_span_midnight(spark, out, deliver):
    before = make_trip(start=MINUTES_PER_DAY - 30, end=MINUTES_PER_DAY)
    after = make_trip(start=MINUTES_PER_DAY + 30, end=MINUTES_PER_DAY + 40)
    shifts = deliver(trips.VendorShifts(spark, out), [after], [before])
    assert rows(shifts) == [
        (
            1,
            make_timestamp(MINUTES_PER_DAY - 30),
            make_timestamp(MINUTES_PER_DAY + 30),
            2,
            5.0,
        )
    ]


def test_invalid_timestamps_are_quarantined_without_dropping_later_trips(
    spark, out, deliver
):
    def make_trip_in_file(file_month, start, **kwargs):
        return make_trip(
            month=file_month,
            start=start,
            end=None if start is None else start + 5,
            **kwargs,
        )

    job = trips.DailyEarnings(spark, out, year=2022)
    january = [
        make_trip_in_file(1, 24 * MINUTES_PER_DAY),
        make_trip_in_file(1, 5000 * MINUTES_PER_DAY),
        make_trip_in_file(1, 32 * MINUTES_PER_DAY - 1),
        make_trip_in_file(1, 32 * MINUTES_PER_DAY),
    ]
    deliver(job, january)
    february = [
        make_trip_in_file(2, -7 * MINUTES_PER_DAY, amount=7.0),
        make_trip_in_file(2, -7 * MINUTES_PER_DAY - 1),
        make_trip_in_file(2, None),
    ]
    daily_earnings = deliver(job, [*february, make_trip(month=2, start=0, end=0)])
    assert sorted(rows(daily_earnings)) == [
        (date(2022, 1, 25), 2, 0, 6.0),
        (date(2022, 2, 1), 2, 1, 5.0),
    ]
    assert collect_multiset(job.set_aside()) == Counter(
        [january[1], january[3], february[1], february[2]]
    )


def test_weekly_top_words_include_late_uploads_and_ignore_duplicates(
    spark, out, deliver
):
    job = text.WeeklyTopWords(spark, out, Lemmatizer.of(make_english_lists(spark)), n=1)
    sunday = (1, 1, make_timestamp(2 * MINUTES_PER_DAY - 1), "kings king\nlove")
    monday = (2, 1, make_timestamp(2 * MINUTES_PER_DAY), "men")
    first_week = date(2021, 12, 27)
    second_week = date(2022, 1, 3)
    top_words = deliver(job, [sunday, sunday], [monday], table="text_uploads")
    assert sorted(rows(top_words)) == [
        (first_week, "king", 2, 1),
        (second_week, "man", 1, 1),
    ]
    top_words = deliver(
        job, [sunday, (3, 1, make_timestamp(0), "loved loving")], table="text_uploads"
    )
    assert sorted(rows(top_words)) == [
        (first_week, "love", 3, 1),
        (second_week, "man", 1, 1),
    ]
