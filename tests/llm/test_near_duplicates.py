import random
from itertools import combinations

import numpy as np
import pytest

from tarn.llm import jobs, near_duplicates
from tarn.llm.arrays import mix64, lengths_to_offsets
from tarn.llm.minhash import (
    SIGNATURE_SIZE,
    intersection_sizes,
    random_draws,
    superminhash,
)
from tarn.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tarn.llm.tables import DOCUMENTS
from tarn.llm.words import Words
from tests.llm.corpus import (
    reference_connected_components,
    reference_tokenize,
    generate_words,
    table,
    text,
)
from tests.support import assert_matches_sql, assert_same_rows

SCHEMA = "doc_id long, text string"


def brute_force_duplicates(docs, threshold_percent):
    shingle_sets = {}
    for doc_id, content in docs:
        words = reference_tokenize(content)
        shingle_sets[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    links = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2)
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in reference_connected_components(shingle_sets, links).items()
    ]


def test_sample_data_matches_sql(spark, sample_dir):
    groups_df = jobs.minhash_near_dedup(spark, sample_dir)
    assert_matches_sql(
        groups_df, jobs.NEAR_DUPLICATE_GROUPS_SQL, sample_dir, [DOCUMENTS]
    )


def test_early_stopping_matches_full_permutation_signatures():
    sets = Words(
        mix64(np.arange(71, dtype=np.uint64)),
        lengths_to_offsets(np.array([1, 0, 10, 60])),
    )
    for set_idx, signature in enumerate(superminhash(sets)):
        expected = [2**64 - 1] * SIGNATURE_SIZE
        permutations = [list(range(SIGNATURE_SIZE)) for _ in sets.of(set_idx)]
        for rank in range(SIGNATURE_SIZE):
            for permutation, fraction, swap_idx in zip(
                permutations, *random_draws(sets.of(set_idx), rank)
            ):
                permutation[rank], permutation[swap_idx] = (
                    permutation[swap_idx],
                    permutation[rank],
                )
                expected[permutation[rank]] = min(
                    expected[permutation[rank]], (rank << 32) + int(fraction)
                )
        assert signature.tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    pairs = np.concatenate(
        [np.r_[0:30, 10:40] + 40 * pair for pair in range(400)]
    ).astype(np.uint64)
    signatures = superminhash(Words(mix64(pairs), np.arange(801) * 30))
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.25 / SIGNATURE_SIZE


def test_handles_edge_case_texts_transitive_matches_and_threshold_boundary(spark):
    base_words = generate_words("base", 104)
    chain_words = generate_words("chain", 200)
    long_text = text("long", 120_000)
    texts = [
        None,
        None,
        "",
        " \t",
        "one Two",
        "ONE\ntwo ",
        "two one",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
    ]
    texts += [
        " ".join(base_words),
        " ".join(base_words[:89]),
        " ".join(base_words[16:]),
        long_text,
        f"{long_text} more",
        f"more {long_text}",
    ]
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 90, 6)]
    docs = list(zip(random.Random(0).sample(range(-50, 50), len(texts)), texts))
    assert_same_rows(
        near_duplicate_groups(table(spark, docs, SCHEMA), SimilarityConfig(0.85)),
        brute_force_duplicates(docs, 85),
    )


def test_splitting_large_groups_into_blocks_preserves_links(spark):
    """Cover near duplicates on both sides of the threshold, and matching pairs among texts that only share a passage."""
    rng = random.Random(1)
    base_words = generate_words("base", 100)
    texts = []
    for n in range(120):
        edit_positions = set(rng.sample(range(100), rng.randint(1, 3)))
        texts.append(
            " ".join(
                f"edit{n % 3}" if position in edit_positions else word
                for position, word in enumerate(base_words)
            )
        )
    texts += [f"{text('passage', 80)} {text(n % 70, 16)} end{n}" for n in range(100)]
    docs = list(zip(rng.sample(range(1000), len(texts)), texts))
    expected = brute_force_duplicates(docs, 80)
    assert 80 < sum(is_kept for *_, is_kept in expected) < 180
    assert_same_rows(
        near_duplicate_groups(
            table(spark, docs, SCHEMA), SimilarityConfig(block_documents=12)
        ),
        expected,
    )


def test_deduplication_preserves_full_rows_regardless_of_ids_and_column_names(spark):
    rows = [
        ("x", 1, "same", 5),
        ("x", 1, "same", 5),
        ("y", 2, "same", 6),
        (None, None, "same", 7),
        ("z", 3, None, 8),
    ]
    docs_df = table(spark, rows, "kept string, doc_id long, text string, root int")
    assert_same_rows(drop_near_duplicates(docs_df), rows[:2] + rows[3:])


def test_skewed_id_is_not_processed_in_a_single_task(spark, monkeypatch):
    """ID 5 repeats one text; ID 7 has many distinct texts, two of which link it to other documents."""

    def size_limited_intersection_sizes(sets):
        if len(sets.lengths) > 50:
            raise MemoryError(f"{len(sets.lengths)} texts in one task")
        return intersection_sizes(sets)

    monkeypatch.setattr(
        near_duplicates, "intersection_sizes", size_limited_intersection_sizes
    )
    docs = (
        [(5, text("one", 60))] * 500
        + [(7, text(n, 60)) for n in range(200)]
        + [(None, text("one", 60))] * 9
    )
    docs += [
        (6, text("one", 61)),
        (3, text(10, 61)),
        (8, text(20, 60)),
        (9, text("other", 60)),
    ]
    roots = {5: 5, 6: 5, 3: 3, 7: 3, 8: 3, 9: 9, None: None}
    expected = [
        (doc_id, len(content.split()) - 4, roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, content in docs
    ]
    assert_same_rows(near_duplicate_groups(table(spark, docs, SCHEMA)), expected)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(table(spark, [], SCHEMA)).collect() == []
