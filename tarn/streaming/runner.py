"""Start streaming queries whose micro-batches update lake tables."""

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tarn.scratch import scratch_scope
from tarn.sources.lake import Lake

STATE_PARTITIONS_SETTING = "spark.tarn.streaming.maxStatePartitions"
_MAX_STATE_PARTITIONS = 16
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def start(
    rows: DataFrame,
    lake: Lake,
    name: str,
    apply_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Process ``rows`` with ``apply_batch`` until caught up, or at a trigger interval such as ``"1 hour"``.

    The checkpoint is stored under ``name`` in the lake's folder, next to the tables it tracks, and a restart
    resumes from it. The last batch before a stop may be replayed, so ``apply_batch`` must be idempotent.
    No watermark is set, so revisions of any age are processed. Scratch data is removed after each batch.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        rows.writeStream.foreachBatch(scratch_scope()(apply_batch))
        .outputMode(output_mode)
        .option("checkpointLocation", f"{lake.path}/_progress.d/{name}")
        .trigger(**trigger)
        .start()
    )


def publish_aggregate(
    aggregate: DataFrame,
    lake: Lake,
    table: str,
    finalize: Callable[[DataFrame], DataFrame],
    every: str | None = None,
) -> StreamingQuery:
    """After each batch, overwrite ``table`` with ``finalize`` applied to a streaming aggregate with small state.

    Spark commits one state store per shuffle partition on every batch, which would mean thousands in a session
    sized for large tables. The query therefore runs in a separate session with fewer shuffle partitions.
    """

    def publish(state: DataFrame, _: int) -> None:
        lake.replace(table, finalize(state))

    spark = aggregate.sparkSession
    view = f"stream_{uuid.uuid4().hex}"
    stream_session = _clone_session(spark)
    max_partitions = int(
        spark.conf.get(STATE_PARTITIONS_SETTING, str(_MAX_STATE_PARTITIONS))
    )
    stream_session.conf.set(
        _SHUFFLE_PARTITIONS,
        min(int(spark.conf.get(_SHUFFLE_PARTITIONS)), max_partitions),
    )

    aggregate.createGlobalTempView(view)
    try:
        stream_df = stream_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
        return start(stream_df, lake, table, publish, every, "complete")
    finally:
        spark.catalog.dropGlobalTempView(view)


def _clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same configuration, skipping static settings that cannot change after startup."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        try:
            new_session.conf.set(key, value)
        except AnalysisException as error:
            if not (error.getCondition() or "").startswith("CANNOT_MODIFY"):
                raise
    return new_session
