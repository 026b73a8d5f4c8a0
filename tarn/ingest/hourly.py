"""Scheduled ingestion of both landing folders. Any scheduler can call ``run_ingestion``, typically every hour."""

import logging
import threading
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tarn.ingest.feeds import FEEDS, Feed
from tarn.ingest.loader import TABLE_CONFLICT_REASONS, load_folder, with_table_sizes
from tarn.scratch import scratch_scope
from tarn.sources.csv_files import BadFile
from tarn.sources.filesystem import Location, OwnedLocation
from tarn.sources.lake import HiddenTableName, Lake

logger = logging.getLogger(__name__)

INGESTION_LOG = HiddenTableName("ingestion_log")
RETRIES = 2
RETRY_DELAY = timedelta(minutes=5)
LEASE_DURATION = timedelta(minutes=10)


class RunInProgress(RuntimeError):
    """Raised when another run is already loading the same lake."""


def run_ingestion(
    spark: SparkSession,
    landing_root: str,
    lake: Lake,
    strict: bool = False,
    reload: bool = False,
    retries: int = RETRIES,
    retry_delay: timedelta = RETRY_DELAY,
) -> DataFrame:
    """Load the epidemic folder and, if that succeeds, the video folder; return a per-file load report.

    Each folder's report is appended to the lake's ``INGESTION_LOG``. Logged files are skipped unless ``reload`` is
    set or their table no longer exists, so a dropped table is fully rebuilt, as is one that was blocked by an
    upload of the same name. Loads are idempotent and are retried up to ``retries`` times. A bad file is skipped, or
    fails the run immediately if ``strict`` is set.
    """
    run_metadata = {
        "run_id": lit(uuid.uuid4().hex),
        "run_started_at": lit(datetime.now(timezone.utc)),
    }

    @scratch_scope()
    def load_feed(feed: Feed, incremental: bool) -> None:
        processed_df = _get_processed_files(lake, feed) if incremental else None
        report_df = load_folder(
            spark,
            f"{landing_root}/{feed.folder}",
            lake,
            feed,
            strict,
            skip=processed_df,
        )
        report_df = with_table_sizes(report_df, lake, feed)
        lake.append(
            INGESTION_LOG,
            report_df.withColumns({"folder": lit(feed.folder), **run_metadata}),
        )

    feeds = discover_feeds(spark, landing_root)
    with exclusive_run(lake):
        incremental = not reload and lake.exists(INGESTION_LOG)
        for feed in feeds:
            _with_retries(partial(load_feed, feed, incremental), retries, retry_delay)
    return lake.read(INGESTION_LOG).filter(col("run_id") == run_metadata["run_id"])


def discover_feeds(
    spark: SparkSession, landing_root: str, feeds: Sequence[Feed] = FEEDS
) -> list[Feed]:
    """Return the feeds that have a folder in ``landing_root``, in load order. Raise if there are none."""
    available_feeds = [
        feed
        for feed in feeds
        if Location(spark, f"{landing_root}/{feed.folder}").exists()
    ]
    if not available_feeds:
        raise FileNotFoundError(
            f"{landing_root} has no folder {' or '.join(feed.folder for feed in feeds)}"
        )
    return available_feeds


@contextmanager
def exclusive_run(lake: Lake, lease: timedelta = LEASE_DURATION) -> Iterator[None]:
    """Hold an exclusive lease on the lake, or raise ``RunInProgress`` if another run is active.

    Each run writes its own lease file before checking for others, so two runs cannot both proceed.
    A heartbeat thread renews the lease; the lease of a crashed run expires and is ignored.
    """
    lease_dir = f"{lake.path}/_runs.d"
    lease_id = uuid.uuid4().hex
    lease_file = OwnedLocation(lake.spark, f"{lease_dir}/{lease_id}")
    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(lease.total_seconds() / 5):
            lease_file.write()

    lease_file.write()
    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        heartbeats = {
            entry.name: entry.modified_at
            for entry in Location(lake.spark, lease_dir).entries()
        }
        now = heartbeats.pop(lease_id)
        if any(
            now - renewed_at < lease.total_seconds()
            for renewed_at in heartbeats.values()
        ):
            raise RunInProgress(f"Another run is loading {lake.path}")
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        lease_file.remove()


def _get_processed_files(lake: Lake, feed: Feed) -> DataFrame:
    """Return the IDs of logged files that are invalid regardless of table state, or whose table still exists."""
    is_processed = ~col("reason").isin(*TABLE_CONFLICT_REASONS) | col(
        "table_name"
    ).isin(lake.tables())
    return (
        lake.read(INGESTION_LOG)
        .filter((col("folder") == feed.folder) & is_processed)
        .select("file_id")
    )


def _with_retries(action: Callable[[], None], retries: int, delay: timedelta) -> None:
    for retries_left in range(retries, 0, -1):
        try:
            return action()
        except BadFile:
            raise
        except Exception:
            logger.exception(
                "The load failed and will be tried again in %s (%d tries left)",
                delay,
                retries_left,
            )
            time.sleep(delay.total_seconds())
    return action()
