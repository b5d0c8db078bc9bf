"""Run the trip and text jobs from the command line."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from farelex.functions.amounts import exact
from farelex.functions.trips import SURCHARGE_RATE
from farelex.jobs import text_tables, trip_reports, trip_tables, word_reports
from farelex.jobs.editions import CorpusTable, WordCountsTable
from farelex.plans import inputs
from farelex.plans.catalog import QUERIES
from farelex.session import build_session
from farelex.sources.store import Table, TableStore
from farelex.sources.tables import SCHEMAS, stream_table
from farelex.sources.text_files import read_numbered_lines
from farelex.sources.trip_files import Delivery, load_monthly_trips
from farelex.sources.word_lists import WordLists, read_stop_list
from farelex.sources.wordnet import read_wordnet
from farelex.streaming import text, trips

Arguments = argparse.Namespace

STOP_LIST_HELP = (
    "a text file with one stop word per line, to use instead of the default"
)

TRIP_STREAMS = {
    "clean-trips": trips.CleanTrips,
    "monthly-earnings": trips.MonthlyEarnings,
    "cohort-cancellations": trips.CohortCancellations,
    "daily-earnings": trips.DailyEarnings,
    "vendor-shifts": trips.VendorShifts,
}
TEXT_STREAMS = {
    "word-counts": (text.WordCounts, "text_lines"),
    "weekly-top-words": (text.WeeklyTopWords, "text_uploads"),
}


def year_reports(args: Arguments) -> None:
    """Clean twelve monthly trip files and make the ten vendor reports."""
    _show_reports(
        trip_reports.build_yearly_reports(build_session(), args.files, args.rate), args
    )


def quick_look(args: Arguments) -> None:
    """Make the ten vendor reports on a few uncleaned trip files."""
    paths = _to_unique_dict(args.files)
    _show_reports(
        trip_reports.build_preview_reports(build_session(), paths, args.rate), args
    )


def validate(args: Arguments) -> None:
    """Clean monthly trip files, and save the usable trips apart from the quarantined ones."""
    spark = build_session()
    raw_trips = load_monthly_trips(spark, _to_unique_dict(args.files))
    quarantine_df = trip_tables.quarantine_trips(
        raw_trips, TableStore(spark, args.store)
    )
    reasons_df = quarantine_df.selectExpr("explode(split(reasons, ',')) AS reason")
    reasons_df.groupBy("reason").count().orderBy("reason").show()


def top_words(args: Arguments) -> None:
    """List the most frequent lemmas of plain text files."""
    spark = build_session()
    job = (
        word_reports.top_tagged_words_in_files
        if args.tagged
        else word_reports.top_words_in_files
    )
    word_lists = WordLists.read(spark, args.word_lists)
    if args.stop_list:
        word_lists = replace(
            word_lists, stop_words=read_stop_list(spark, args.stop_list)
        )
    words = job(spark, args.text, word_lists, args.n)
    _save_or_show(
        "top_tagged_words" if args.tagged else "top_words", words, args.store, args.n
    )


def number_lines(args: Arguments) -> None:
    """Read plain text files into a table of numbered lines."""
    _save_or_show(
        "lines", read_numbered_lines(build_session(), args.text), args.store, args.rows
    )


def index(args: Arguments) -> None:
    """Save a concordance of the corpus."""
    spark = build_session()
    store = TableStore(spark, args.store)
    text_tables.publish_word_index(*inputs.load_corpus(spark, args.data_dir), store)


def look_up(args: Arguments) -> None:
    """Show the works and lines in which a lemma occurs, from a saved concordance."""
    entries = text_tables.look_up_word(
        TableStore(build_session(), args.store), args.lemma
    )
    entries.orderBy(entries["count"].desc(), "work_id").show(args.rows, truncate=80)


def import_wordnet(args: Arguments) -> None:
    """Turn a WordNet database into the word lists for English."""
    read_wordnet(build_session(), args.database, args.stop_list).write(args.data_dir)


def apply_files(args: Arguments) -> None:
    """Bring the saved trips and vendor-month totals up to date with monthly files."""
    spark = build_session()
    delivery = Delivery.of_files(spark, _to_unique_dict(args.files))
    store = TableStore(spark, args.store)
    applied_versions = trip_tables.replace_reissued_months(delivery, store)
    applied_versions |= trip_tables.upsert_month_totals(delivery, store)
    files = ", ".join(
        f"{month}:{version}" for month, version in sorted(applied_versions.items())
    )
    print(f"Applied {files or 'nothing: no file is newer than the saved issue'}")


def merge_uploads(args: Arguments) -> None:
    """Bring the saved corpus and word counts up to date with uploaded editions."""
    spark = build_session()
    lines, lemmatizer = inputs.load_corpus(spark, args.data_dir)
    uploads = spark.read.schema(SCHEMAS["text_uploads"]).parquet(args.uploads)
    store = TableStore(spark, args.store)
    for table in (CorpusTable(store), WordCountsTable(store, lemmatizer)):
        table.start(lines)
        table.merge(uploads)


def stream(args: Arguments) -> None:
    """Keep a saved table current with the Parquet files that arrive in a folder."""
    spark = build_session()
    if args.job in TEXT_STREAMS:
        job_class, table = TEXT_STREAMS[args.job]
        job_args = [
            inputs.lemmatizer(spark, _required(args.word_lists, "--word-lists"))
        ]
    else:
        job_class = TRIP_STREAMS[args.job]
        table = "taxi_trips"
        job_args = (
            [_required(args.year, "--year")] if job_class is trips.DailyEarnings else []
        )
    job = job_class(spark, args.store, *job_args)
    stream_df = stream_table(spark, args.inbox, table, args.files_per_batch)
    if args.every:
        job.start(stream_df, args.every).awaitTermination()
    else:
        job.catch_up(stream_df)
        job.result().show(truncate=False)


def query(args: Arguments) -> None:
    """Run a ready-made query on a data folder."""
    if args.name not in QUERIES:
        raise ValueError(f"There is no query {args.name}; see the command list-queries")
    _save_or_show(
        args.name,
        QUERIES[args.name](build_session(), args.data_dir),
        args.store,
        args.rows,
    )


def list_queries(args: Arguments) -> None:
    """List the ready-made queries."""
    for name, query_fn in QUERIES.items():
        print(f"{name:34}{inspect.getdoc(query_fn)}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _parser().parse_args(argv)
    try:
        args.run(args)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        print(f"farelex: {error}", file=sys.stderr)
        return 1
    return 0


def labelled_path(argument: str) -> tuple[str, str]:
    """Parse ``LABEL=PATH``."""
    label, path = argument.split("=", 1)
    return label, path


def monthly_path(argument: str) -> tuple[int, str]:
    """Parse ``MONTH=PATH``."""
    month, path = labelled_path(argument)
    return int(month), path


def issued_path(argument: str) -> tuple[tuple[int, int], str]:
    """Parse ``MONTH:ISSUE=PATH``, where ``ISSUE`` is the file's version number."""
    label, path = labelled_path(argument)
    month, version = label.split(":")
    return (int(month), int(version)), path


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="farelex", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        handler: Callable[[Arguments], None], *parents
    ) -> argparse.ArgumentParser:
        name = handler.__name__.replace("_", "-")
        summary = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    store_parser, rows_parser, rate_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    store_parser.add_argument(
        "--store", help="save the whole result in this store, and show nothing"
    )
    rows_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    rate_parser.add_argument(
        "--rate", type=exact, default=SURCHARGE_RATE, help="the card surcharge"
    )

    add_command(year_reports, store_parser, rows_parser, rate_parser).add_argument(
        "files", nargs="+", metavar="PATH"
    )
    add_command(quick_look, store_parser, rows_parser, rate_parser).add_argument(
        "files", nargs="+", type=labelled_path, metavar="LABEL=PATH"
    )

    command = add_command(validate)
    command.add_argument("store")
    command.add_argument("files", nargs="+", type=monthly_path, metavar="MONTH=PATH")

    command = add_command(top_words, store_parser)
    command.add_argument("text", help="a text file, or a folder of them")
    command.add_argument(
        "--word-lists", required=True, help="the folder with the word lists"
    )
    command.add_argument("--stop-list", help=STOP_LIST_HELP)
    command.add_argument("-n", type=int, default=100, help="how many words to list")
    command.add_argument(
        "--tagged", action="store_true", help="count each category apart"
    )

    command = add_command(number_lines, store_parser, rows_parser)
    command.add_argument("text", help="a text file, or a folder of them")

    command = add_command(index)
    command.add_argument("store")
    command.add_argument(
        "data_dir", help="the folder with the lines and the word lists"
    )

    command = add_command(look_up, rows_parser)
    command.add_argument("store")
    command.add_argument("lemma")

    command = add_command(import_wordnet)
    command.add_argument(
        "database", help="the folder with index.noun, noun.exc and so on"
    )
    command.add_argument("stop_list", nargs="?", help=STOP_LIST_HELP)
    command.add_argument("data_dir", help="the folder to write the word lists into")

    command = add_command(apply_files)
    command.add_argument("store")
    command.add_argument(
        "files", nargs="+", type=issued_path, metavar="MONTH:ISSUE=PATH"
    )

    command = add_command(merge_uploads)
    command.add_argument("store")
    command.add_argument(
        "data_dir", help="the folder with the original lines and the word lists"
    )
    command.add_argument("uploads", help="a Parquet table of uploads")

    command = add_command(stream)
    command.add_argument("job", choices=[*TRIP_STREAMS, *TEXT_STREAMS])
    command.add_argument("inbox")
    command.add_argument("store")
    command.add_argument(
        "--every", help="keep running with a batch this often, as in '1 minute'"
    )
    command.add_argument("--files-per-batch", type=int)
    command.add_argument(
        "--year", type=int, help="the year of the files, for daily-earnings"
    )
    command.add_argument(
        "--word-lists", help="the folder with the word lists, for text jobs"
    )

    command = add_command(query, store_parser, rows_parser)
    command.add_argument("name")
    command.add_argument("data_dir")

    add_command(list_queries)
    return parser


def _required(value, option: str):
    if value is None:
        raise ValueError(f"This job needs {option}")
    return value


def _to_unique_dict(pairs: list[tuple]) -> dict:
    paths = dict(pairs)
    if len(paths) < len(pairs):
        raise ValueError("Two files have the same tag")
    return paths


def _save_or_show(
    name: str, df: DataFrame, store_path: str | None, num_rows: int
) -> None:
    if store_path:
        store = TableStore(df.sparkSession, store_path)
        store.publish(Table(name), df)
        print(f"Saved {name} in", *store.paths(Table(name)))
    else:
        print(name)
        df.show(num_rows, truncate=False)


def _show_reports(reports: trip_reports.Reports, args: Arguments) -> None:
    if args.store:
        reports.save(TableStore(build_session(), args.store))
        return
    for (scenario, name), report in reports.items():
        _save_or_show(f"{name} ({scenario})", report, None, args.rows)
