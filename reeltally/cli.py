"""Command-line interface with one subcommand per job. Paths may use any Spark file system."""

from __future__ import annotations

import datetime as dt
import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from reeltally.ingest import export, layouts, loads, merges, routing, totals
from reeltally.plans.dimensions import Band
from reeltally.registry import all_queries
from reeltally.reports import (
    active_users,
    rating_band,
    title_genres,
    top_raters,
    zip_ages,
)
from reeltally.reports.edition import Edition, publish_edition
from reeltally.session import build_session
from reeltally.sources.publish import VersionedFolder
from reeltally.sources.tables import read_table, read_tables
from reeltally.sources.text import read_lines
from reeltally.streaming.activity import ActiveUsers, MonthlyTopRaters
from reeltally.streaming.band import RatingBand
from reeltally.streaming.current_means import MovieMeans, ZipAges
from reeltally.streaming.dedupe import UniqueRatings
from reeltally.streaming.job import line_stream, table_stream
from reeltally.streaming.sessions import RatingSessions
from reeltally.streaming.windows import GenreWindows

LAYOUTS = {
    "users": layouts.USER_LAYOUT,
    "movies": layouts.MOVIE_LAYOUT,
    "ratings": layouts.RATING_LAYOUT,
}

# Export kind -> (function that initializes the store, function that merges into it).
MERGE_FUNCTIONS = {
    "users": (merges.store_users, merges.merge_users),
    "movies": (merges.store_catalog, merges.replace_catalog),
    "ratings": (merges.store_latest_ratings, merges.merge_ratings),
}

# Job name -> (job class, input stream kind, required static tables).
STREAMING_JOBS = {
    "active-users": (ActiveUsers, "ratings", ()),
    "rating-band": (RatingBand, "ratings", ("users", "movies")),
    "top-raters": (MonthlyTopRaters, "lines", ()),
    "unique-ratings": (UniqueRatings, "ratings", ()),
    "genre-windows": (GenreWindows, "ratings", ("movies",)),
    "sessions": (RatingSessions, "ratings", ()),
    "movie-means": (MovieMeans, "ratings", ()),
    "zip-ages": (ZipAges, "users", ()),
}

Handler = Callable[[SparkSession, Namespace], object]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    if args.command == "stream" and STREAMING_JOBS[args.job][2] and not args.data_dir:
        parser.error(f"the job {args.job} needs --data-dir")
    try:
        args.handler(build_session(args.master), args)
    except (FileExistsError, FileNotFoundError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _run_active_users_report(spark: SparkSession, args: Namespace) -> None:
    """Report the users who gave more than N ratings."""
    active_users.publish(spark, args.ratings, args.output, args.n)


def _run_title_genres_report(spark: SparkSession, args: Namespace) -> None:
    """Report the genres of the titles that occur in a text."""
    title_genres.publish(spark, args.movies, args.output, args.titles)


def _run_youngest_zipcodes_report(spark: SparkSession, args: Namespace) -> None:
    """Report the zip codes with the lowest average age."""
    zip_ages.publish(spark, args.users, args.output, args.zipcodes)


def _run_top_raters_report(spark: SparkSession, args: Namespace) -> None:
    """Report the most active raters."""
    top_raters.publish(spark, args.ratings, args.users, args.output, args.raters)


def _run_rating_band_report(spark: SparkSession, args: Namespace) -> None:
    """Report the movies that an audience rates within a band."""
    rating_band.publish(
        spark, args.inputs, args.output, _parse_band(args), not args.many_files
    )


def _run_all_reports(spark: SparkSession, args: Namespace) -> None:
    """Publish all five reports, or those that an earlier run left undone."""
    inputs = (args.users, args.movies, args.ratings)
    edition = Edition(
        *inputs, args.titles, args.n, args.zipcodes, args.raters, _parse_band(args)
    )
    publish_edition(spark, edition, args.output).show(truncate=False)


def _run_load(spark: SparkSession, args: Namespace) -> None:
    """Load the raw files that a store does not have yet."""
    results = loads.load_files(
        spark, args.input, LAYOUTS[args.kind], args.store, args.encoding
    )
    results.groupBy("status").count().show()


def _run_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a raw export into a stored table."""
    init_store, merge = MERGE_FUNCTIONS[args.kind]
    if args.data_dir and not VersionedFolder(spark, args.store).versions():
        init_store(read_table(spark, args.data_dir, args.kind), args.store)
    merge(read_lines(spark, args.input, args.encoding), args.store)


def _run_route(spark: SparkSession, args: Namespace) -> None:
    """Sort mixed files into user, movie and rating lines by their names."""
    routing.route_files(spark, args.inputs, args.output)


def _run_refresh_totals(spark: SparkSession, args: Namespace) -> None:
    """Add finished months of loads to the stored totals per movie and gender."""
    ratings, users = read_tables(spark, args.data_dir, "ratings", "users")
    totals.refresh_totals(ratings, users, args.months, args.store)


def _run_export(spark: SparkSession, args: Namespace) -> None:
    """Write all ratings with their titles as tab-separated text."""
    export.export_ratings(
        *read_tables(spark, args.data_dir, "ratings", "movies"), args.output
    )


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job on the files in an inbox."""
    job_class, input_kind, static_tables = STREAMING_JOBS[args.job]
    job = job_class(
        spark, args.store, *read_tables(spark, args.data_dir, *static_tables)
    )
    if input_kind == "lines":
        stream = line_stream(spark, args.inbox)
    else:
        stream = table_stream(spark, args.inbox, input_kind)
    job.run(stream, args.every)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a folder of tables."""
    result = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _parse_band(args: Namespace) -> Band:
    return Band(args.gender, tuple(args.genres.split(",")), args.low, args.high)


def _parse_month(text: str) -> dt.date:
    return dt.datetime.strptime(text, "%Y-%m").date()


def _build_parser() -> ArgumentParser:
    default_band = Band()
    argument_specs = {
        "n": {"type": int, "help": "report users with strictly more ratings than this"},
        "inputs": {
            "nargs": "+",
            "help": "folders of users.dat, movies.dat and ratings.dat files",
        },
        "kind": {"choices": LAYOUTS},
        "job": {"choices": STREAMING_JOBS},
        "months": {"nargs": "+", "type": _parse_month, "metavar": "YYYY-MM"},
        "name": {
            "choices": all_queries(),
            "metavar": "name",
            "help": "see the command 'list'",
        },
        "--zipcodes": {"type": int, "default": zip_ages.DEFAULT_SIZE},
        "--raters": {"type": int, "default": top_raters.DEFAULT_SIZE},
        "--gender": {"default": default_band.gender},
        "--genres": {
            "default": ",".join(default_band.genres),
            "help": "separated by commas",
        },
        "--low": {"type": float, "default": default_band.low},
        "--high": {"type": float, "default": default_band.high},
        "--many-files": {
            "action": "store_true",
            "help": "write ordered files in parallel",
        },
        "--encoding": {"default": "UTF-8", "choices": ["UTF-8", "ISO-8859-1"]},
        "--data-dir": {"help": "folder of the tables to start from or to join with"},
        "--every": {"help": "keep running at an interval such as '1 minute'"},
        "--output": {"help": "write Parquet here instead of showing the first rows"},
    }
    band_options = "--gender --genres --low --high"
    commands: dict[str, tuple[Handler, str]] = {
        "active-users": (_run_active_users_report, "ratings output n"),
        "genres-of-titles": (_run_title_genres_report, "movies output titles"),
        "youngest-zipcodes": (_run_youngest_zipcodes_report, "users output --zipcodes"),
        "top-raters": (_run_top_raters_report, "ratings users output --raters"),
        "rating-band": (
            _run_rating_band_report,
            f"inputs output --many-files {band_options}",
        ),
        "all-reports": (
            _run_all_reports,
            f"users movies ratings output n titles --zipcodes --raters {band_options}",
        ),
        "load": (_run_load, "kind input store --encoding"),
        "merge": (_run_merge, "kind input store --encoding --data-dir"),
        "route": (_run_route, "inputs output"),
        "refresh-totals": (_run_refresh_totals, "data_dir store months"),
        "export": (_run_export, "data_dir output"),
        "stream": (_run_stream, "job inbox store --data-dir --every"),
        "query": (_run_query, "name data_dir --output"),
    }

    parser = ArgumentParser(
        prog="reeltally", description="Jobs on users, movies and ratings."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit gives one")
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    subparsers.add_parser("list", help="Name the ready-made queries.")
    for command, (handler, arg_names) in commands.items():
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            command, help=help_text, description=help_text
        )
        subparser.set_defaults(handler=handler)
        for name in arg_names.split():
            subparser.add_argument(name, **argument_specs.get(name, {}))
    return parser
