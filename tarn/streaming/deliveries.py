"""Streaming jobs over delivered files, read from a landing folder or an archive table."""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lag, unix_micros, window
from pyspark.sql.streaming import StreamingQuery

from tarn.functions.names import is_valid_table_name
from tarn.ingest.feeds import EPIDEMIC_FEED, VIDEO_FEED, Feed, target_table_name
from tarn.ingest.hourly import exclusive_run, discover_feeds
from tarn.ingest.loader import load_deliveries
from tarn.sources.csv_files import byte_count
from tarn.sources.dataset import VIDEO_FILE_COLUMNS
from tarn.sources.lake import HiddenTableName, Lake
from tarn.sources.landing import read_folder, stream_folder
from tarn.streaming.runner import publish_aggregate, start

DECLARED_VIDEO_FEED = replace(VIDEO_FEED, declared_types=VIDEO_FILE_COLUMNS)
STREAMED_FEEDS = (EPIDEMIC_FEED, DECLARED_VIDEO_FEED)
DELIVERY_SESSIONS = "delivery_sessions"
SESSION_GAP = timedelta(hours=24)


def skipped_files_table(feed: Feed) -> HiddenTableName:
    """Return the name of the table where a feed's stream logs each skipped file and the reason."""
    return HiddenTableName(f"skipped_{feed.folder}_files")


def ingest_files(
    deliveries: DataFrame,
    lake: Lake,
    feed: Feed = DECLARED_VIDEO_FEED,
    every: str | None = None,
    history: Callable[[], DataFrame] | None = None,
) -> StreamingQuery:
    """Upsert incoming CSV files into their keyed tables, and log skipped files in ``skipped_files_table``.

    Rows track their source delivery, so a late file never overwrites a newer one and batch replays are idempotent.
    Declared columns make a table's schema independent of which file is processed first. A feed without them needs the
    stream's source as ``history`` for the same guarantee; see ``load_deliveries``. With ``history``, a dropped table is
    also fully rebuilt when its next file arrives.
    """
    log_table = skipped_files_table(feed)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        if history and batch_id:
            _restore_dropped_tables(batch, lake, feed, history)
        report = load_deliveries(batch, lake, feed, history=history)
        loaded = report.filter("reason IS NULL")
        skipped = report.filter("reason IS NOT NULL")
        if lake.exists(log_table):
            if not lake.read(log_table).join(loaded, "file_id", "left_semi").isEmpty():
                lake.replace(
                    log_table, lake.read(log_table).join(loaded, "file_id", "left_anti")
                )
            skipped = skipped.join(lake.read(log_table), "file_id", "left_anti")
        lake.append(
            log_table,
            skipped.select(
                "file_id", "arrived_at", "file_name", "table_name", "reason"
            ),
        )

    return start(deliveries, lake, f"{feed.folder}_files", load_batch, every)


def _restore_dropped_tables(
    batch: DataFrame, lake: Lake, feed: Feed, history: Callable[[], DataFrame]
) -> None:
    table = target_table_name([feed])
    missing_tables = (
        batch.filter(is_valid_table_name(table) & ~table.isin(lake.tables()))
        .select(table)
        .distinct()
        .collect()
    )
    if missing_tables:
        load_deliveries(
            history().filter(table.isin([name for (name,) in missing_tables])),
            lake,
            feed,
        )


def watch_landing(landing_root: str, lake: Lake, every: str | None = None) -> None:
    """Stream all landing folders into the lake until caught up, or indefinitely at the trigger interval ``every``.

    Replaces the scheduled load and locks it out while running. If one stream fails, all are stopped.
    """
    feeds = discover_feeds(lake.spark, landing_root, STREAMED_FEEDS)
    with exclusive_run(lake), ExitStack() as stack:
        queries = []
        for feed in feeds:
            source_args = lake.spark, f"{landing_root}/{feed.folder}", feed.folder
            queries.append(
                ingest_files(
                    stream_folder(*source_args),
                    lake,
                    feed,
                    every,
                    partial(read_folder, *source_args),
                )
            )
            stack.callback(queries[-1].stop)
        while queries:
            queries = [
                query for query in queries if not query.awaitTermination(timeout=1)
            ]


def monitor_sessions(
    deliveries: DataFrame,
    lake: Lake,
    gap: timedelta = SESSION_GAP,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``DELIVERY_SESSIONS``: deliveries sessionized per file name, split on inactivity longer than ``gap``.

    The state holds one row per name and tumbling window of length ``gap``, whose deliveries always share a session.
    Map-side aggregation handles hot keys, and a late delivery can still merge two sessions.
    """
    key_cols = ["folder", "file_name"]
    gap_micros = gap // timedelta(microseconds=1)
    file_size = byte_count(deliveries)
    window_stats = deliveries.groupBy(
        *key_cols, window("arrived_at", f"{gap_micros} microseconds")
    ).agg(
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        count("*").alias("deliveries"),
        F.sum(file_size).alias("total_bytes"),
        count_if(file_size == 0).alias("empty_files"),
    )

    def sessionize(state: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy(*key_cols).orderBy("first_arrival")
        idle_micros = unix_micros("first_arrival") - unix_micros(
            lag("last_arrival").over(window_spec)
        )
        return (
            state.withColumn("starts_session", idle_micros > gap_micros)
            .withColumn("session", count_if("starts_session").over(window_spec))
            .groupBy(*key_cols, "session")
            .agg(
                F.min("first_arrival").alias("first_arrival"),
                F.max("last_arrival").alias("last_arrival"),
                *(
                    F.sum(metric).alias(metric)
                    for metric in ("deliveries", "total_bytes", "empty_files")
                ),
            )
            .drop("session")
        )

    return publish_aggregate(window_stats, lake, DELIVERY_SESSIONS, sessionize, every)
