"""The command line: ``python -m tarn --help``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tarn.concurrency import map_concurrently
from tarn.epidemic import dashboard as epidemic_dashboard
from tarn.epidemic.tables import read_loaded_rows
from tarn.ingest import uploads
from tarn.ingest.feeds import COUNTRIES
from tarn.ingest.hourly import (
    RunInProgress,
    exclusive_run,
    discover_feeds,
    run_ingestion,
)
from tarn.ingest.keyed_tables import drop_lineage
from tarn.ingest.row_tables import write_row_tables
from tarn.operators.profile import preview, profile_table, union_table_results
from tarn.plans.catalog import JOBS
from tarn.quality.overview import preview_lake, profile_lake
from tarn.sources.csv_files import BadFile
from tarn.sources.dataset import CATEGORIES, REGION_TOTALS, WORLD_DAYS
from tarn.sources.lake import InvalidTableName, Lake, TableNotFound
from tarn.sources.landing import read_folder
from tarn.streaming.deliveries import watch_landing
from tarn.videos import dashboard as video_dashboard
from tarn.videos.columns import standard_categories
from tarn.videos.tables import read_country_tables

Results = Iterator[tuple[str, DataFrame]]

_CELL_WIDTH = 80


def main(arguments: Sequence[str] | None = None) -> int:
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tarn").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or _new_session()
    try:
        for name, result in options.command(spark, options):
            if options.output:
                result.write.parquet(f"{options.output}/{name}")
            else:
                print(name)
                result.show(options.rows, truncate=_CELL_WIDTH)
    except (
        BadFile,
        FileNotFoundError,
        InvalidTableName,
        RunInProgress,
        TableNotFound,
    ) as refusal:
        print(refusal, file=sys.stderr)
        return 1
    return 0


def _ingest(spark: SparkSession, options: argparse.Namespace) -> Results:
    """load the new files in the corona and youtube folders"""
    lake = Lake.open(spark, options.lake)
    report = run_ingestion(
        spark, options.landing, lake, strict=options.strict, reload=options.reload
    )
    yield "report", report.drop("run_id", "run_started_at").orderBy(
        "folder", "arrived_at", "file_id"
    )


def _watch(spark: SparkSession, options: argparse.Namespace) -> Results:
    """stream the files that arrive in the corona and youtube folders"""
    lake = Lake.open(spark, options.lake)
    watch_landing(options.landing, lake, options.every)
    yield "tables", lake.overview()


def _tables(spark: SparkSession, options: argparse.Namespace) -> Results:
    """list the tables with their row counts"""
    yield "tables", Lake.open(spark, options.lake).overview()


def _describe(spark: SparkSession, options: argparse.Namespace) -> Results:
    """show the first rows, column types and missing values of a table, or of all tables"""
    lake = Lake.open(spark, options.lake)
    if options.table is None:
        yield "preview", preview_lake(lake)
        yield "columns", profile_lake(lake)
    else:
        table = drop_lineage(lake.read(options.table))
        yield "preview", preview(table)
        yield "columns", profile_table(table)


def _upload(spark: SparkSession, options: argparse.Namespace) -> Results:
    """store a CSV file as a table, or only preview it if no table is named"""
    if options.table is None:
        yield "preview", uploads.preview_csv(spark, options.file)
        return
    lake = Lake.open(spark, options.lake)
    with exclusive_run(lake):
        table = uploads.import_csv(lake, options.file, options.table)
    yield "preview", preview(table)


def _drop(spark: SparkSession, options: argparse.Namespace) -> Results:
    """drop a table; its files join the superseded data"""
    lake = Lake.open(spark, options.lake)
    with exclusive_run(lake):
        lake.drop(options.table)
    yield "tables", lake.overview()


def _compact(spark: SparkSession, options: argparse.Namespace) -> Results:
    """fold the segments of all keyed tables, which makes reading them cheaper"""
    lake = Lake.open(spark, options.lake)
    with exclusive_run(lake):
        map_concurrently(spark, lake.compact, lake.tables())
    yield "tables", lake.overview()


def _superseded(spark: SparkSession, options: argparse.Namespace) -> Results:
    """list the folders with replaced and dropped data, which the lake no longer needs"""
    lake = Lake.open(spark, options.lake)
    folders = [(path.removeprefix(f"{lake.path}/"),) for path in lake.superseded()]
    yield "superseded", spark.createDataFrame(folders, "folder string")


def _videos(spark: SparkSession, options: argparse.Namespace) -> Results:
    """show the video dashboard"""
    videos = read_country_tables(Lake.open(spark, options.lake), options.countries)
    yield from video_dashboard.results(videos, standard_categories(spark)).items()


def _epidemic(spark: SparkSession, options: argparse.Namespace) -> Results:
    """show the epidemic dashboard"""
    lake = Lake.open(spark, options.lake)
    yield from epidemic_dashboard.build_dashboard(
        read_loaded_rows(lake, REGION_TOTALS), read_loaded_rows(lake, WORLD_DAYS)
    ).items()


def _dataset(spark: SparkSession, options: argparse.Namespace) -> Results:
    """write all records in the corona and youtube folders, unmerged, as a new dataset for the named jobs"""
    folders = [feed.folder for feed in discover_feeds(spark, options.landing)]
    deliveries = [
        read_folder(spark, f"{options.landing}/{folder}", folder) for folder in folders
    ]
    tables = write_row_tables(reduce(DataFrame.unionByName, deliveries), options.data)
    standard_categories(spark).coalesce(1).write.parquet(CATEGORIES.path(options.data))
    yield "tables", union_table_results(
        {name: rows.groupBy().count() for name, rows in tables.items()}
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> Results:
    """run a named job on a dataset of Parquet tables"""
    job = JOBS[options.job]
    keeps_tables = options.lake and "lake" in inspect.signature(job).parameters
    yield options.job, job(
        spark,
        options.data,
        **({"lake": Lake.open(spark, options.lake)} if keeps_tables else {}),
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tarn", description="Load, manage and analyse a CSV data lake."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command, *positionals: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--rows", type=int, default=50, help="how many rows of each result to print"
        )
        subparser.add_argument(
            "--output", help="write the whole results to this folder as Parquet instead"
        )
        for name in positionals:
            subparser.add_argument(name)
        return subparser

    ingest = add(_ingest, "lake", "landing")
    ingest.add_argument(
        "--strict",
        action="store_true",
        help="stop at a bad file instead of skipping it",
    )
    ingest.add_argument(
        "--reload",
        action="store_true",
        help="also read the files that earlier runs have seen",
    )
    add(_watch, "lake", "landing").add_argument(
        "--every", help="keep running at an interval such as '1 hour'"
    )
    add(_tables, "lake")
    add(_describe, "lake").add_argument("table", nargs="?")
    add(_upload, "lake", "file").add_argument("table", nargs="?")
    add(_drop, "lake", "table")
    add(_compact, "lake")
    add(_superseded, "lake")
    add(_videos, "lake").add_argument("countries", nargs="*", default=COUNTRIES)
    add(_epidemic, "lake")
    add(_dataset, "landing", "data")
    run = add(_run)
    run.add_argument(
        "job", choices=sorted(JOBS), metavar="job", help="one of: %(choices)s"
    )
    run.add_argument("data")
    run.add_argument("--lake", help="keep the tables that the job writes in this lake")
    return parser


def _new_session() -> SparkSession:
    spark = (
        SparkSession.builder.appName("tarn")
        .config("spark.ui.enabled", "false")
        # Noting the Python line behind every column expression costs several calls to the JVM each.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    context = spark.sparkContext
    partitions = "spark.sql.shuffle.partitions"
    if context.master.startswith("local") and not context.getConf().contains(
        partitions
    ):
        spark.conf.set(partitions, context.defaultParallelism)
    return spark
