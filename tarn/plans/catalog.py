"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tarn.plans import epidemic, files, merges, quality, streams, videos

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (files, merges, quality, videos, epidemic, streams)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
