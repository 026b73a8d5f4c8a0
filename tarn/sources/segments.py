"""Keyed tables that grow by segments, so that a merge costs what its batch holds and not what the table does.

Each batch is reduced to one row per key and stored as a partition of its own, a *segment*. Readers combine the segments
by the table's ``MergeRule``, which is stored with the table. Now and then small segments are folded into one. A fold
takes in several times as much as the largest of them, so a row is rewritten only a logarithmic number of times.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, max_by, struct
from pyspark.sql.types import StructField, StructType

from tarn.functions.names import column, columns
from tarn.functions.rows import prepend_key_hash

SEGMENT = "_segment"
MIN_SEGMENTS_TO_COMPACT = 8
_COMPACTION_SIZE_RATIO = 4


@dataclass(frozen=True)
class MergeRule:
    """How the rows of one key become one. Null keys are equal.

    The row that is greatest by the SQL expressions in ``precedence`` wins, and of equal ones that of the later segment.
    The columns or struct fields in ``combined`` are SQL aggregates over all the rows instead. ``notes`` are columns
    that a batch stores for its own report, and that readers of the table do not see.
    """

    keys: Sequence[str]
    precedence: Sequence[str] = ()
    combined: Mapping[str, str] = field(default_factory=dict)
    notes: Sequence[str] = ()

    @classmethod
    def of(cls, schema: StructType) -> "MergeRule | None":
        """The rule of stored segments; none for a plain table."""
        noted = schema[SEGMENT].metadata if SEGMENT in schema.names else {}
        return cls(**noted["rule"]) if "rule" in noted else None

    def reduce(self, rows: DataFrame) -> DataFrame:
        """One row per key. Columns are aggregated one by one, so only those that the caller selects are read."""
        order = [
            *map(expr, self.precedence),
            col(SEGMENT) if SEGMENT in rows.columns else lit(0),
        ]
        precedence = struct(*order)

        def value(own: StructField) -> Column:
            chosen = max_by(column(own.name), precedence)
            for target, aggregate in self.combined.items():
                name, _, nested = target.partition(".")
                if name == own.name:
                    chosen = (
                        chosen.withField(nested, expr(aggregate))
                        if nested
                        else expr(aggregate)
                    )
            return chosen.alias(own.name, metadata=own.metadata)

        values = [value(own) for own in rows.schema if own.name not in self.keys]
        if not values:
            return rows.distinct()
        return (
            rows.groupBy(*prepend_key_hash(self.keys))
            .agg(*values)
            .select(*columns(rows.columns))
        )

    def as_segment(self, rows: DataFrame, number: int) -> DataFrame:
        return rows.select(
            "*",
            lit(segment_name(number)).alias(SEGMENT, metadata={"rule": asdict(self)}),
        )


def segment_name(number: int) -> str:
    """Padded, so that names sort like numbers."""
    return f"{number:010}"


def select_segments_to_compact(sizes: Mapping[str, int]) -> list[str]:
    """The longest run of the newest segments, at least ``FOLD_AT``, that is ``_FOLD_GAIN`` times its largest."""
    names = sorted(sizes)
    runs = (names[first:] for first in range(len(names) - MIN_SEGMENTS_TO_COMPACT + 1))
    return next(
        (
            run
            for run in runs
            if _COMPACTION_SIZE_RATIO * max(map(sizes.get, run))
            <= sum(map(sizes.get, run))
        ),
        [],
    )
