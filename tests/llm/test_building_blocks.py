import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tarn.llm.arrays import HashIndex, sort_hashes
from tarn.llm.union_find import connected_components, find_min_roots
from tarn.llm.words import (
    CHUNK_BYTES,
    tokenize_on_whitespace,
    tokenize_and_stem,
    text_chunks,
)
from tests.llm.corpus import reference_connected_components, reference_tokenize, table

fast_settings = settings(max_examples=100, deadline=None, database=None)


@given(
    st.lists(st.none() | st.text("aAbÉé\0 \t\n\x0b\x1c\xa0", max_size=40), max_size=6)
)
@fast_settings
def test_hashes_are_equal_iff_tokens_are_equal(texts):
    actual = tokenize_on_whitespace(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [reference_tokenize(text) for text in texts]
    assert actual.lengths.tolist() == [len(words) for words in expected]
    words = [word for text in expected for word in text]
    assert (
        len(set(zip(words, actual.hashes)))
        == len(set(words))
        == len(set(actual.hashes))
    )


def test_long_tokens_are_hashed_without_truncation():
    words = [
        "x" * 5000 + "a",
        "x" * 5000 + "b",
        "x" * 8 + "a" * 8 + "b" * 8,
        "x" * 8 + "b" * 8 + "a" * 8,
    ]
    assert len(set(tokenize_on_whitespace(pa.array(words)).hashes)) == 4


def test_tokenize_and_stem_ignores_case_and_punctuation():
    (words,) = tokenize_and_stem(
        pa.array(["“ÉTÉ”—it's\xa042: 東京", "été it s 42 東 京", None])
    )
    assert words.of(0).tolist() == words.of(1).tolist()
    assert words.lengths.tolist() == [6, 6, 0]


def test_chunking_preserves_rows_and_isolates_oversized_text():
    batch = pa.record_batch({"text": ["a", None, "b" * 2 * CHUNK_BYTES, "c"]})
    assert [len(chunk) for chunk in text_chunks([batch])] == [2, 1, 1]


hashes = st.lists(
    st.integers(0, 5) | st.integers(2**64 - 3, 2**64 - 1) | st.integers(0, 2**64 - 1),
    max_size=20,
)


@given(hashes, hashes)
@fast_settings
def test_hash_index_finds_first_occurrence(stored, queries):
    stored.sort()
    positions = HashIndex(np.array(stored, np.uint64)).find(
        np.array(stored + queries, np.uint64)
    )
    assert positions.tolist() == [
        stored.index(value) if value in stored else -1 for value in stored + queries
    ]


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
@fast_settings
def test_local_union_find_matches_reference(edges):
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    assert dict(
        enumerate(find_min_roots(20, src, dst))
    ) == reference_connected_components(range(20), edges)


def test_distributed_union_find_handles_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(-50, 50), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 260)),
        (500, 500),
        (601, 600),
        (600, 601),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        table(spark, edges, "a long, b long"), links_per_task=60
    )
    assert sorted(actual.collect()) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


@given(
    st.lists(
        st.integers(0, 40)
        | st.integers(0, 2**64 - 1)
        | st.integers(2**64 - 40, 2**64 - 1)
    )
)
@fast_settings
def test_sort_hashes_is_stable_and_distinguishes_low_bits(values):
    sort_indices, sorted_hashes = sort_hashes(np.array(values, np.uint64))
    assert sort_indices.tolist() == sorted(range(len(values)), key=values.__getitem__)
    assert sorted_hashes.tolist() == sorted(values)
