"""Helpers for limiting the cost of merging sketches."""

from pyspark.sql import DataFrame

MAX_TASKS_SETTING = "spark.tarn.sketch.maxTasks"
_MAX_TASKS = 4096


def limit_sketch_tasks(df: DataFrame) -> DataFrame:
    """Coalesce ``df`` to cap the number of tasks, without shuffling or leaving cores idle.

    Each task builds a partial sketch per group, and a single task merges them. With one task per file split, the
    merge cost would grow with the input size.
    """
    max_tasks = int(df.sparkSession.conf.get(MAX_TASKS_SETTING, str(_MAX_TASKS)))
    return df.coalesce(max(max_tasks, df.sparkSession.sparkContext.defaultParallelism))
