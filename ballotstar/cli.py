"""Build, query and publish election tables on Spark."""

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ballotstar.model import RegionalLevel
from ballotstar.plans.candidacy_star import ELECTION_STAR, StarDirectory, election_star
from ballotstar.plans.exchange import publish_star
from ballotstar.plans.extracts import REQUEST_LAYOUT, ingest_files, refresh
from ballotstar.plans.incremental import ResumableBuild, load_elections
from ballotstar.plans.scans import query_listings, query_votes
from ballotstar.plans.warehouse import audit_star
from ballotstar.queries import all_queries
from ballotstar.session import build_session
from ballotstar.sources.databases import CatalogDatabase, JdbcDatabase
from ballotstar.sources.formats import GZIP_CSV, PARQUET
from ballotstar.sources.store import Snapshot, Store
from ballotstar.sources.tables import (
    CANDIDATES,
    COALITIONS,
    EXTRACTS,
    STORED_PEOPLE,
    VOTES,
)
from ballotstar.streaming.job import StreamJob
from ballotstar.streaming.landing import (
    VoteDeduplicationJob,
    ExtractIngestionJob,
    PersonDimensionJob,
)
from ballotstar.streaming.leaders import RaceLeadersJob
from ballotstar.streaming.matching import VoteCandidateJoinJob
from ballotstar.streaming.totals import (
    CoalitionTotalsJob,
    HourlyProgressJob,
    VoteTotalsJob,
)

OUTPUT_FORMATS = {"parquet": PARQUET, "csv": GZIP_CSV}
SOURCE_TABLES = {table.name: table for table in (VOTES, CANDIDATES, COALITIONS)}

# Maps each job name to its class and the tables it reads as streams.
STREAM_JOBS = {
    "vote-totals": (VoteTotalsJob, [VOTES]),
    "coalition-totals": (CoalitionTotalsJob, [VOTES]),
    "hourly-progress": (HourlyProgressJob, [VOTES]),
    "race-leaders": (RaceLeadersJob, [VOTES]),
    "distinct-votes": (VoteDeduplicationJob, [VOTES]),
    "vote-candidate-matches": (VoteCandidateJoinJob, [VOTES, CANDIDATES]),
    "person-dimension": (PersonDimensionJob, [CANDIDATES]),
    "extract-landing": (ExtractIngestionJob, [EXTRACTS]),
}


def list_queries(_: argparse.Namespace) -> None:
    """List the queries that can be run by name."""
    for name, query in all_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def run_query(args: argparse.Namespace) -> None:
    """Run a query by name."""
    query = all_queries()[args.query]
    options = {"output_dir": args.store} if args.store else {}
    if not options.keys() <= inspect.signature(query).parameters.keys():
        raise SystemExit(f"{args.query} keeps no tables, so it takes no --store")
    _write_or_show(query(build_session(), args.input, **options), args)


def request(args: argparse.Namespace) -> None:
    """Query a source table by year, office, state, value filters and column list."""
    df = SOURCE_TABLES[args.source].read(build_session(), args.input)
    options = {
        "state": args.state,
        "filters": dict(args.filter),
        "columns": args.columns,
    }
    if args.source == VOTES.name:
        _write_or_show(
            query_votes(df, args.year, args.office, args.level, **options), args
        )
    else:
        _write_or_show(query_listings(df, args.year, args.office, **options), args)


def load(args: argparse.Namespace) -> None:
    """Load raw CSV responses into a store that the other commands can use as input."""
    spark = build_session()
    extracts = EXTRACTS.read(spark, args.input)
    layout = replace(REQUEST_LAYOUT, buckets=args.buckets)
    _print_table_paths(refresh(Store(spark, args.output), extracts, layout=layout))


def load_csv(args: argparse.Namespace) -> None:
    """Load a directory of CSV files with arbitrary headers into one source table of a store."""
    store = Store(build_session(), args.output)
    _print_table_paths(ingest_files(store, SOURCE_TABLES[args.source], args.folder))


def build_star(args: argparse.Namespace) -> None:
    """Build the election star schema and export it as gzip CSV."""
    spark = build_session()
    if args.resumable:
        ResumableBuild(spark, args.input, args.output).finish()
    else:
        election_star(spark, args.input, args.output)
    _print_table_paths(StarDirectory(spark, args.output).export())


def add_year(args: argparse.Namespace) -> None:
    """Load elections into a stored star schema, replacing their existing data, and re-export it."""
    spark = build_session()
    star_dir = StarDirectory(spark, args.output)
    votes = VOTES.read(spark, args.input)
    candidates = CANDIDATES.read(spark, args.input)
    load_elections(star_dir.store, args.year, votes, candidates)
    _print_table_paths(star_dir.export())


def adopt(args: argparse.Namespace) -> None:
    """Import a star schema that exists only as gzip CSV files, so that years can be added to it."""
    star_dir = StarDirectory(build_session(), args.output)
    star_dir.adopt(args.folder)
    _print_table_paths(star_dir.export(upper_case=True))


def audit(args: argparse.Namespace) -> None:
    """Validate a stored star schema, failing on non-dense ids or orphaned foreign keys."""
    snapshot = StarDirectory(build_session(), args.star).store.current()
    report = audit_star(snapshot, ELECTION_STAR).orderBy("dimension").toPandas()
    print(report.to_string(index=False))
    if report["orphan_facts"].any() or not report["dense"].all():
        raise SystemExit(f"the star in {args.star} is damaged")


def publish(args: argparse.Namespace) -> None:
    """Load an existing star schema export into a database, overwriting the target tables."""
    spark = build_session()
    if args.jdbc_url:
        database = JdbcDatabase(spark, args.jdbc_url)
    else:
        database = CatalogDatabase.create(spark, args.database)
    publish_star(
        StarDirectory(spark, args.star).export_dir,
        ELECTION_STAR,
        database,
        args.with_fact,
    )


def stream(args: argparse.Namespace) -> None:
    """Run a streaming job on the files that arrive in <landing>/<table name>."""
    spark = build_session()
    job_class, tables = STREAM_JOBS[args.job]
    streams = [
        table.stream(spark, f"{args.landing}/{table.name}", args.files_per_batch)
        for table in tables
    ]
    _create_stream_job(spark, job_class, args).start(
        *streams, every=args.every
    ).awaitTermination()


def locate(args: argparse.Namespace) -> None:
    """Print a store's current table directories, or its superseded ones."""
    store = Store(build_session(), args.store)
    if args.superseded:
        print(*store.superseded(), sep="\n")
    else:
        _print_table_paths(store.current())


def _create_stream_job(
    spark: SparkSession, job_class: type, args: argparse.Namespace
) -> StreamJob:
    if job_class is CoalitionTotalsJob:
        if not args.input:
            raise SystemExit(
                f"{args.job} needs --input, the folder of the coalitions table"
            )
        return CoalitionTotalsJob(
            spark, args.output, COALITIONS.read(spark, args.input)
        )
    job = job_class(spark, args.output)
    if job_class is PersonDimensionJob and args.input:
        job.start_from(STORED_PEOPLE.read(spark, args.input))
    return job


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        OUTPUT_FORMATS[args.format].write(df, args.output)
    else:
        df.show(truncate=40)


def _print_table_paths(snapshot: Snapshot) -> None:
    for table in sorted(snapshot.tables):
        for path in snapshot.paths(table):
            print(f"{table}\t{path}")


def _parse_column_value(text: str) -> tuple[str, str]:
    column, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form column=value")
    return column, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ballotstar", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(action=handler)
        return subparser

    input_parser, result_parser, output_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    input_parser.add_argument(
        "--input", required=True, help="the folder of the input tables"
    )
    result_parser.add_argument(
        "--output", help="a new folder for the result; without it, a preview"
    )
    result_parser.add_argument("--format", choices=OUTPUT_FORMATS, default="parquet")
    output_parser.add_argument(
        "--output", required=True, help="the folder that the job keeps"
    )

    add_command("list", list_queries)

    subparser = add_command("run", run_query, input_parser, result_parser)
    subparser.add_argument("query", choices=all_queries(), metavar="query")
    subparser.add_argument(
        "--store", help="where a query that maintains tables keeps them"
    )

    subparser = add_command("request", request, input_parser, result_parser)
    subparser.add_argument("source", choices=SOURCE_TABLES)
    subparser.add_argument("--year")
    subparser.add_argument("--office")
    subparser.add_argument("--state")
    subparser.add_argument(
        "--level", type=int, default=0, choices=list(map(int, RegionalLevel))
    )
    subparser.add_argument(
        "--filter", type=_parse_column_value, action="append", default=[]
    )
    subparser.add_argument("--columns", nargs="+")

    subparser = add_command("load", load, input_parser, output_parser)
    subparser.add_argument(
        "--buckets",
        type=int,
        default=REQUEST_LAYOUT.buckets,
        help="per year and office of a new store",
    )

    subparser = add_command("load-csv", load_csv, output_parser)
    subparser.add_argument("source", choices=SOURCE_TABLES)
    subparser.add_argument("folder")

    subparser = add_command("build-star", build_star, input_parser, output_parser)
    subparser.add_argument(
        "--resumable", action="store_true", help="continue where a run stopped"
    )

    add_command("add-year", add_year, input_parser, output_parser).add_argument(
        "year", nargs="+"
    )

    add_command("adopt", adopt, output_parser).add_argument(
        "folder", help="where the <table>.csv.gz are"
    )

    add_command("audit", audit).add_argument(
        "star", help="the output folder of build-star"
    )

    subparser = add_command("publish", publish)
    subparser.add_argument("star", help="the output folder of build-star")
    subparser.add_argument(
        "--with-fact", action="store_true", help="publish the fact table too"
    )
    target_group = subparser.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--database", help="a database in Spark's catalog")
    target_group.add_argument("--jdbc-url")

    subparser = add_command("stream", stream, output_parser)
    subparser.add_argument("job", choices=STREAM_JOBS)
    subparser.add_argument("--landing", required=True)
    subparser.add_argument(
        "--input", help="the folder of the tables that do not arrive as streams"
    )
    subparser.add_argument(
        "--every", help='such as "30 seconds"; without it, stop when caught up'
    )
    subparser.add_argument("--files-per-batch", type=int)

    subparser = add_command("locate", locate)
    subparser.add_argument("store")
    subparser.add_argument("--superseded", action="store_true")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    args = _build_parser().parse_args(argv)
    args.action(args)
