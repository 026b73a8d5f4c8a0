"""Run per-shard computations that need group-wide aggregates, without collecting the group in one task.

A computation is a series of steps. In each, a shard emits counts for distinct 64-bit hashes in ascending order, and in
the next it receives their group-wide totals. Hashes are range-partitioned, so task size does not grow with the group.
They are shuffled without the bits implied by their sort order or the trailing zero bits common to all of them.
"""

import pickle
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tarn.llm.arrays import lengths_to_offsets, run_starts, sort_hashes
from tarn.llm.packing import (
    compress,
    decompress,
    pack_counts,
    pack_sorted,
    unpack_counts,
    unpack_sorted,
)

_RESPONSE_SCHEMA = "site long, shard long, part long, notes binary, values binary"
_REQUEST_SCHEMA = f"{_RESPONSE_SCHEMA}, keys binary"
# Every shard sends a row to every range partition, so larger partitions mean fewer, larger rows.
_SHARDS_PER_PART = 4


@dataclass(frozen=True)
class ShardedComputation:
    """A multi-step computation over the shards of a group.

    ``open`` builds a shard from its rows and a dictionary of state that persists between steps. Each entry in ``steps``
    pairs a function ``(shard, previous totals) -> (hashes, values)`` with the ufunc that aggregates the values.
    ``finish`` takes the same arguments and returns the result. Input rows carry the group key ``site``, the group's
    number of ``shards``, and their ``shard`` id.
    """

    open: Callable[[pa.Table, dict], Any]
    steps: Sequence[tuple[Callable, np.ufunc]]
    finish: Callable[[Any, np.ndarray], pa.Table]

    def across_tasks(self, df: DataFrame, num_tasks: int, schema: str) -> DataFrame:
        """Run the computation across tasks. The input is shuffled once, and every step reuses the shuffle output."""
        df = df.repartition(num_tasks, "site", "shard")

        def run_step(step: int, responses: DataFrame | None, schema: str) -> DataFrame:
            shards = df.groupBy("site", "shard")
            if responses is None:
                return shards.applyInArrow(
                    lambda rows: self._advance(step, rows, None), schema
                )
            cogrouped = shards.cogroup(
                responses.repartition(num_tasks, "site", "shard").groupBy(
                    "site", "shard"
                )
            )
            return cogrouped.applyInArrow(
                lambda rows, response_rows: self._advance(step, rows, response_rows),
                schema,
            )

        def aggregate_requests(step: int, requests: DataFrame) -> DataFrame:
            parts = requests.repartition(num_tasks, "site", "part").groupBy(
                "site", "part"
            )
            return parts.applyInArrow(
                lambda part: self._answer(step, part), _RESPONSE_SCHEMA
            )

        responses = None
        for step in range(len(self.steps)):
            responses = aggregate_requests(
                step, run_step(step, responses, _REQUEST_SCHEMA)
            )
        return run_step(len(self.steps), responses, schema)

    def in_one_task(self, rows: pa.Table) -> pa.Table:
        """Run the computation locally for one complete group, opening one shard at a time."""
        if rows["shards"][0].as_py() == 1:
            shard, totals = self.open(rows, {}), None
            for step_fn, _ in self.steps:
                _, totals = step_fn(shard, totals)
            return self.finish(shard, totals)

        shards = _split_by_column(rows, "shard")
        responses = [None] * len(shards)
        for step in range(len(self.steps)):
            requests = pa.concat_tables(
                self._advance(step, *args) for args in zip(shards, responses)
            )
            responses = _split_by_column(
                pa.concat_tables(
                    self._answer(step, part)
                    for part in _split_by_column(requests, "part")
                ),
                "shard",
            )
        return pa.concat_tables(
            self._advance(len(self.steps), *args) for args in zip(shards, responses)
        )

    def _advance(
        self, step: int, rows: pa.Table, responses: pa.Table | None
    ) -> pa.Table:
        """Return a shard's requests, one row per target partition, or its result after the last step."""
        state, totals = {}, None
        if responses is not None:
            responses = responses.sort_by("part")
            state = pickle.loads(decompress(responses["notes"].drop_null()[0].as_py()))
            totals = np.concatenate(
                [unpack_counts(values) for values in responses["values"].to_pylist()]
            )
        shard = self.open(rows, state)
        if step == len(self.steps):
            return self.finish(shard, totals)

        keys, values = self.steps[step][0](shard, totals)
        shard_id = rows["shard"][0].as_py()
        num_parts = -(-rows["shards"][0].as_py() // _SHARDS_PER_PART)
        offsets = np.searchsorted(
            ((keys >> 32) * np.uint64(num_parts) >> 32).view(np.int64),
            np.arange(num_parts + 1),
        )
        state_part = shard_id % num_parts
        packed_state = compress(pickle.dumps(state))
        target_parts = np.union1d(np.flatnonzero(np.diff(offsets)), [state_part])
        slices = list(map(slice, offsets[target_parts], offsets[target_parts + 1]))
        return pa.table(
            {
                "site": np.full(len(target_parts), rows["site"][0].as_py()),
                "shard": np.full(len(target_parts), shard_id),
                "part": target_parts,
                "notes": pa.array(
                    [
                        packed_state if part == state_part else None
                        for part in target_parts
                    ],
                    pa.binary(),
                ),
                "values": pa.array(
                    [pack_counts(values[part_slice]) for part_slice in slices],
                    pa.binary(),
                ),
                "keys": pa.array(
                    [pack_sorted(keys[part_slice]) for part_slice in slices],
                    pa.binary(),
                ),
            }
        )

    def _answer(self, step: int, requests: pa.Table) -> pa.Table:
        keys = [unpack_sorted(keys) for keys in requests["keys"].to_pylist()]
        offsets = lengths_to_offsets(list(map(len, keys)))
        values = np.concatenate(
            [unpack_counts(values) for values in requests["values"].to_pylist()]
        )
        order, keys = sort_hashes(np.concatenate(keys))
        is_first = run_starts(keys)
        values[order] = self.steps[step][1].reduceat(
            values[order], np.flatnonzero(is_first)
        )[np.cumsum(is_first) - 1]
        totals = pa.array(
            [pack_counts(row_values) for row_values in np.split(values, offsets[1:-1])],
            pa.binary(),
        )
        return requests.drop_columns(["values", "keys"]).append_column("values", totals)


def _split_by_column(table: pa.Table, column: str) -> list[pa.Table]:
    return [
        table.filter(pc.equal(table[column], value))
        for value in np.unique(table[column])
    ]
