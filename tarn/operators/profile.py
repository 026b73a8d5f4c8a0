"""Data profiling for tables with any flat schema: types, missing values, value ranges, previews and samples."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    isnull,
    lit,
    nanvl,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from tarn.functions.literals import sql_text, text_array
from tarn.functions.names import column
from tarn.functions.numbers import or_zero

PREVIEW_ROWS = 5

# NaN also counts as missing for these types.
_FLOAT_TYPES = ("float", "double")


def describe_tables(
    tables: Mapping[str, DataFrame], describe: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``describe`` to each table and union the results into a single query, labelled by ``table_name``."""
    return union_table_results(
        {name: describe(table) for name, table in tables.items()}
    )


def union_table_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union results that share a schema, labelling each with its ``table_name``."""
    labelled_dfs = (
        df.selectExpr(f"{sql_text(name)} AS table_name", "*")
        for name, df in results.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def profile_table(table: DataFrame, sample_rows: int | None = None) -> DataFrame:
    """Return each column's position, type and ``null_count`` in one pass over all rows or the first ``sample_rows``."""
    df = table if sample_rows is None else table.limit(sample_rows)
    # Use positional aliases, because Spark would substitute ${...} in column names embedded in SQL text.
    aliases = [f"column_{position}" for position in range(len(table.columns))]
    profile_exprs = [
        f"""named_struct(
            'column_name', {sql_text(name)}, 'column_no', {position}, 'data_type', {sql_text(data_type)},
            'row_count', count(*),
            'null_count', count(*) - count({f"nanvl({alias}, NULL)" if data_type in _FLOAT_TYPES else alias})
        )"""
        for position, (alias, (name, data_type)) in enumerate(
            zip(aliases, table.dtypes), start=1
        )
    ]
    return df.toDF(*aliases).selectExpr(f"inline(array({', '.join(profile_exprs)}))")


def value_profile(table: DataFrame) -> DataFrame:
    """Return each column's exact distinct count, plus its minimum, maximum and mode as strings.

    All columns share one scan and one value-count aggregation. Values are wrapped in a struct with one field per
    type so that numbers sort numerically. Ties for the mode resolve to the smallest value.
    """
    data_types = sorted({data_type for _, data_type in table.dtypes})

    def build_cell(name: str, col_type: str) -> Column:
        typed_fields = [
            (column(name) if dtype == col_type else lit(None).cast(dtype)).alias(dtype)
            for dtype in data_types
        ]
        value = when(column(name).isNotNull(), struct(*typed_fields))
        return struct(lit(name).alias("column_name"), value.alias("value"))

    def cast_to_string(value: Column) -> Column:
        return coalesce(*(value[dtype].cast("string") for dtype in data_types))

    unpivoted_df = table.select(
        inline(
            array(*(build_cell(name, data_type) for name, data_type in table.dtypes))
        )
    )
    placeholder_df = table.sparkSession.tvf.explode(
        text_array(table.columns)
    ).withColumn("value", lit(None))
    mode = F.min(
        when(col("value").isNotNull(), struct((-col("count")).alias("rarity"), "value"))
    )
    return (
        unpivoted_df.union(placeholder_df)
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            count("value").alias("distinct_count"),
            cast_to_string(F.min("value")).alias("min_value"),
            cast_to_string(F.max("value")).alias("max_value"),
            cast_to_string(mode["value"]).alias("top_value"),
            or_zero(-mode["rarity"]).alias("top_count"),
        )
    )


def preview(
    table: DataFrame, n: int = PREVIEW_ROWS, order_by: str | None = None
) -> DataFrame:
    """Return ``n`` arbitrary rows, or the first ``n`` by ``order_by``, which must be unique and non-null.

    With ``order_by``, the cutoff is computed from that column alone; the other columns are read only from row
    groups that may contain a match.
    """
    if order_by is None:
        return table.limit(n)
    sort_col = column(order_by)
    cutoff = (
        table.select(sort_col).orderBy(sort_col).limit(n).agg(F.max(sort_col)).scalar()
    )
    return table.filter(sort_col <= cutoff)


def as_json(df: DataFrame, id_col: str) -> DataFrame:
    """Convert rows of any schema to three columns: ``id_col``, ``null_fields`` and ``row_json``."""
    values = [
        nanvl(column(name), lit(None)) if dtype in _FLOAT_TYPES else column(name)
        for name, dtype in df.dtypes
    ]
    null_count = F.size(array_remove(array(*map(isnull, values)), False))
    return df.select(
        column(id_col), null_count.alias("null_fields"), row_json().alias("row_json")
    )


def row_json() -> Column:
    """Serialize the row as a JSON object, including nulls and formatting timestamps in UTC."""
    options = {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    return to_json(struct("*"), options)


def uniform_sample(
    table: DataFrame, size: int, id_col: str, seed: int = 0
) -> DataFrame:
    """Return a deterministic uniform sample of exactly ``size`` rows, or all rows if there are fewer.

    Rows are selected in hash order of ``id_col``, which must be unique. As in Meng's ScaSRS (2013), rows with a
    negligible chance of selection are filtered out during the scan, so the final sort sees barely more than ``size``
    rows regardless of task count. The oversampling margin keeps the probability of an undersized sample below 1e-20.
    """
    sampling_key = _sampling_key(id_col, seed)
    expected_candidates = size + 10 * size**0.5 + 100
    row_count = table.agg(count("*")).scalar()
    return (
        table.filter(sampling_key * row_count < expected_candidates)
        .orderBy(sampling_key, column(id_col))
        .limit(size)
    )


def sample_from_files(
    table: DataFrame, size: int, id_col: str, seed: int = 0
) -> DataFrame:
    """Return the ``uniform_sample`` of a file-backed table, reading at most ``size`` files in full.

    The sample is selected eagerly from ``id_col`` alone. The other columns are then read only from files that
    contain a sampled row.
    """
    sort_key = struct(
        _sampling_key(id_col, seed).alias("draw"), column(id_col).alias("identity")
    )
    file_path = col("_metadata.file_path")
    sample_df = uniform_sample(
        table.select(column(id_col), file_path.alias("_path")), size, id_col, seed
    )
    sampled_paths, max_sort_key = sample_df.agg(
        collect_set("_path"), F.max(sort_key)
    ).first()
    if max_sort_key is None:
        return table.limit(0)
    cutoff = struct(
        *(lit(value).alias(name) for name, value in max_sort_key.asDict().items())
    )
    return table.filter(file_path.isin(sampled_paths) & (sort_key <= cutoff))


def _sampling_key(id_col: str, seed: int) -> Column:
    """Hash the row ID and seed to a deterministic pseudorandom number in [0, 1)."""
    modulus = 2**53
    return pmod(xxhash64(column(id_col), lit(seed)), lit(modulus)) / modulus
