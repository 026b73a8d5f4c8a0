"""Round-trip tests for the encodings used to pack shuffle data."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tarn.llm.packing import pack_counts, pack_sorted, unpack_counts, unpack_sorted


@given(st.lists(st.integers(0, 2**64 - 1), max_size=50), st.integers(0, 63))
@settings(max_examples=300, deadline=None, database=None)
def test_sorted_values_round_trip(values, trailing_zero_bits):
    values = sorted(
        value >> trailing_zero_bits << trailing_zero_bits for value in values
    )
    assert unpack_sorted(pack_sorted(np.array(values, np.uint64))).tolist() == values


@given(st.lists(st.integers(0, 2**63 - 1), max_size=50))
@settings(max_examples=100, deadline=None, database=None)
def test_counts_round_trip(counts):
    assert unpack_counts(pack_counts(np.array(counts, np.int64))).tolist() == counts
