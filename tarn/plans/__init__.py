"""Ready-to-run jobs. Each takes ``(spark, data_dir)``, applies the library to a dataset and returns a DataFrame.

Jobs that write tables also take a ``lake``, which defaults to a temporary lake in the shared scratch
folder. The ``sql`` folder contains equivalent DuckDB queries for many jobs, which the tests use as a reference.
"""

from importlib import resources


def equivalent_sql() -> dict[str, str]:
    """Return the equivalent DuckDB queries by job name. They read from views named after the dataset's tables."""
    sql_files = sorted(
        (resources.files(__name__) / "sql").iterdir(), key=lambda file: file.name
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }
