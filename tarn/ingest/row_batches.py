"""Upsert batches of parsed rows into keyed lake tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tarn.functions.names import columns
from tarn.operators.joins import broadcast_if_small, join_on_keys
from tarn.operators.merge import Side, align_and_union, upsert_outcomes
from tarn.operators.ranking import get_current_rows
from tarn.scratch import checkpoint
from tarn.sources.lake import HiddenTableName, Lake, TableName
from tarn.sources.segments import SEGMENT, MergeRule

_DEFAULT_OUTCOME_EXPRS = {"outcome": "'kept'", "ignored_rows": "0L"}


def upsert_table(
    lake: Lake,
    table: str,
    batch: DataFrame,
    keys: Sequence[str],
    prefer: Side = "incoming",
    series: Sequence[str] = (),
) -> DataFrame:
    """Upsert a batch ordered by ``row_ord`` and return the table's rows with their ``upsert_outcomes``.

    The table is created if it does not exist. Outcomes are stored with the rows, so one shuffle by key produces both.
    The first merge rewrites the table, which may contain duplicate keys. Later merges shuffle only the batch's keys,
    unless a column is widened. A rewrite partitions the rows by ``series``, if given.
    """
    lake.recover(table)
    rule = MergeRule(list(keys), precedence=[], notes=list(_DEFAULT_OUTCOME_EXPRS))
    stored_df, is_keyed = batch.limit(0), False
    if lake.exists(table):
        stored_df = lake.read(table)
        is_keyed = MergeRule.of(lake.read_stored(table).schema) == rule
    needs_rewrite = (
        not is_keyed
        or align_and_union(stored_df, batch).dtypes[:-1] != stored_df.dtypes
    )
    if not needs_rewrite:
        batch_keys = _distinct_keys(batch, keys)
        stored_df = join_on_keys(stored_df, batch_keys, keys, "semi")
    # Checking the matched rows for skewed series would recompute the semi join.
    outcomes = upsert_outcomes(
        stored_df, batch, keys, "row_ord", prefer, series if needs_rewrite else ()
    )
    merged_df = outcomes.select(*columns(stored_df.columns), *_DEFAULT_OUTCOME_EXPRS)
    previous_segments = [] if needs_rewrite else lake.segments(table)
    lake.stage_merge(table, merged_df, rule, anew=needs_rewrite)()

    written_df = (
        lake.read_stored(table)
        .filter(~col(SEGMENT).isin(previous_segments))
        .drop(SEGMENT)
    )
    if needs_rewrite:
        return written_df
    return written_df.union(
        join_on_keys(lake.read(table), batch_keys, keys, "anti").selectExpr(
            "*", *_DEFAULT_OUTCOME_EXPRS.values()
        )
    )


def upsert_latest(
    lake: Lake, table: TableName, batch: DataFrame, keys: Sequence[str]
) -> None:
    """Upsert a batch without reading existing rows, keeping each key's first row from its latest load.

    The merge is idempotent and independent of batch order.
    """
    lake.merge(
        table, get_current_rows(batch, keys), MergeRule(keys, ["loaded_at", "~row_ord"])
    )


def upsert_with_totals(
    lake: Lake,
    name: str,
    batch: DataFrame,
    batch_no: int,
    keys: Sequence[str],
    by: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Upsert a batch like ``upsert_latest`` and return the sums of ``measures`` over each group's current rows.

    The sums are stored and updated incrementally: each batch adds the latest rows' values and subtracts those of the
    rows they replace. This takes one scan for the batch's keys, but no other rows are shuffled or written. A sum with
    no non-null values is null, and replaying a ``batch_no`` is a no-op.
    """
    rows_table = HiddenTableName(f"{name}_rows")
    totals_table = HiddenTableName(f"{name}_totals")
    lake.recover(rows_table)
    replaced_df = batch.limit(0)
    if lake.exists(rows_table):
        replaced_df = checkpoint(
            join_on_keys(
                lake.read(rows_table), _distinct_keys(batch, keys), keys, "semi"
            )
        )
    latest_df = checkpoint(get_current_rows(replaced_df.unionByName(batch), keys))

    # Use decimals because the deltas can overflow 64 bits even when the sums do not.
    sum_inputs = {"_rows": lit(1)} | {
        measure: value.cast("decimal(28)") for measure, value in measures.items()
    }
    sum_inputs |= {
        f"_{measure}_values": value.isNotNull().cast("int")
        for measure, value in measures.items()
    }
    additions = latest_df.select(
        *by, *(expr.alias(column_name) for column_name, expr in sum_inputs.items())
    )
    retractions = replaced_df.select(*by, *(-expr for expr in sum_inputs.values()))
    sum_rule = MergeRule(
        by, combined={column_name: f"sum({column_name})" for column_name in sum_inputs}
    )
    # Merge the totals first: their deltas can only be computed while the old rows are still current.
    lake.merge(
        totals_table, sum_rule.reduce(additions.union(retractions)), sum_rule, batch_no
    )
    lake.merge(rows_table, latest_df, MergeRule(keys), batch_no)

    sums = [
        when(col(f"_{measure}_values") > 0, col(measure).cast("long")).alias(measure)
        for measure in measures
    ]
    return lake.read(totals_table).filter("_rows > 0").select(*by, *sums)


def _distinct_keys(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    return broadcast_if_small(batch.select(*columns(keys)).distinct())


@dataclass(frozen=True)
class BatchedLoad:
    """Loads delivered rows into a keyed table in batches, split on ``loaded_at`` at the given ``boundaries``.

    The job is stateless. Batches are published atomically and in order, so the table's latest ``loaded_at``
    identifies the completed batches, and a job interrupted at any point can safely be rerun.
    """

    lake: Lake
    table: str
    rows: DataFrame
    keys: Sequence[str]
    boundaries: Sequence[datetime]

    def run(self) -> DataFrame:
        """Load all pending batches and return the table."""
        self.lake.recover(self.table)
        for batch_no in range(self._next_batch(), len(self.boundaries) + 1):
            self.stage(batch_no)
            self.lake.publish(self.table)
        return self.lake.read(self.table)

    def stage(self, batch_no: int) -> None:
        """Write the table's next version, with the given batch merged in, without publishing it."""
        batch = self.rows
        if batch_no > 0:
            batch = batch.filter(col("loaded_at") >= self.boundaries[batch_no - 1])
        if batch_no < len(self.boundaries):
            batch = batch.filter(col("loaded_at") < self.boundaries[batch_no])
        stored_df = (
            self.lake.read(self.table)
            if self.lake.exists(self.table)
            else batch.limit(0)
        )
        self.lake.stage(
            self.table, get_current_rows(stored_df.unionByName(batch), self.keys)
        )

    def _next_batch(self) -> int:
        """Return the next batch number. The last batch is unbounded and may have grown, so it is always pending."""
        if not self.lake.exists(self.table):
            return 0
        high_watermark = F.max("loaded_at")
        boundaries_passed = sum(
            ((high_watermark >= boundary).cast("int") for boundary in self.boundaries),
            lit(0),
        )
        completed_count = (
            self.lake.read(self.table)
            .agg(when(high_watermark.isNotNull(), boundaries_passed + 1).otherwise(0))
            .first()[0]
        )
        return min(completed_count, len(self.boundaries))
