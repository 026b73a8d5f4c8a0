import math

import numpy as np
import pytest

from tarn.llm import embedding_duplicates, jobs
from tarn.llm.embedding_duplicates import GraphIndex, near_duplicate_vectors
from tarn.llm.tables import EMBEDDINGS
from tarn.llm.vector_graph import (
    build_graph,
    greedy_search,
    find_medoids,
    robust_prune,
    l2_normalize,
)
from tarn.llm.vector_shards import ShardingConfig, assign_overlapping_shards
from tests.datasets import read_rows
from tests.llm.corpus import reference_connected_components, table
from tests.support import assert_same_rows


def brute_force_duplicates(rows):
    ids, vectors, labels = (np.array(values) for values in zip(*rows))
    normalized = l2_normalize(vectors.astype(np.float32).astype(np.float64))
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    roots = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (vec_id, int(n_links), roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, n_links in zip(ids.tolist(), adjacency.sum(axis=1))
    ]


def generate_vectors(singles, pairs, clump):
    """Generate random vectors, pairs on both sides of the threshold, a near-duplicate cluster and exact duplicates."""
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(singles + pairs, 32))
    paired_vectors = base_vectors[:pairs] + rng.normal(size=(pairs, 32)) * rng.uniform(
        0.02, 0.25, (pairs, 1)
    )
    cluster_vectors = base_vectors[-1] + rng.normal(size=(clump, 32)) * rng.choice(
        [0.02] * 4 + [0.15], (clump, 1)
    )
    vectors = np.vstack(
        [base_vectors, paired_vectors, cluster_vectors, paired_vectors[:9]]
    )
    return [
        (vec_id, vector, 0)
        for vec_id, vector in zip(
            rng.permutation(len(vectors)).tolist(), vectors.tolist()
        )
    ]


def test_sample_data_matches_brute_force(spark, sample_dir):
    expected = brute_force_duplicates(
        [tuple(row.values()) for row in read_rows(EMBEDDINGS, sample_dir)]
    )
    assert_same_rows(
        jobs.embedding_near_dedup(spark, sample_dir).drop("audited_recall"), expected
    )


def test_recall_across_shards_when_cluster_exceeds_shard_size(spark):
    rows = generate_vectors(singles=300, pairs=250, clump=400)
    result_df = near_duplicate_vectors(
        table(spark, rows, EMBEDDINGS.schema),
        index=GraphIndex(ShardingConfig(max_rows=200)),
    )
    actual = {row.vec_id: row for row in result_df.collect()}
    expected = brute_force_duplicates(rows)
    expected_roots = {vec_id: root for vec_id, _, root, _ in expected}

    for vec_id, n_links, root, _ in expected:
        assert (
            actual[vec_id].n_links <= n_links
            and expected_roots[actual[vec_id].component_id] == root
        )
    cluster_recalls = [
        actual[vec_id].n_links / n_links
        for vec_id, n_links, *_ in expected
        if n_links > 100
    ]
    pair_recalls = [
        actual[vec_id].n_links / n_links
        for vec_id, n_links, *_ in expected
        if 0 < n_links < 100
    ]
    assert len(cluster_recalls) > 300 and min(cluster_recalls) > 0.99
    assert len(pair_recalls) > 300 and np.mean(pair_recalls) > 0.95
    assert actual[0].audited_recall > 0.95


def test_large_dense_cluster_is_not_replicated_across_block_pairs(spark, tmp_path):
    rng = np.random.default_rng(0)
    vectors = np.vstack(
        [1 + rng.normal(size=(3000, 8)) * 0.01, 1 + rng.normal(size=(5, 8)) * 0.3]
    )
    embeddings_df = table(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<float>"
    )
    assignments_df, cores_df = assign_overlapping_shards(
        embeddings_df.selectExpr("*", "0L AS space"),
        0.2,
        ShardingConfig(max_rows=200),
        str(tmp_path),
    )
    assert (
        2990
        < max(size for _, size in cores_df.groupBy("core").count().collect())
        <= 3000
    )
    assert assignments_df.count() < 3 * 3000


def test_failed_audit_retries_search_with_wider_beam(spark, monkeypatch):
    original_search = embedding_duplicates._search
    beam_widths = []

    def search_with_empty_first_result(nodes, threshold, beam):
        beam_widths.append(beam)
        return original_search(nodes, threshold, beam).limit(
            0 if len(beam_widths) == 1 else 1000
        )

    monkeypatch.setattr(embedding_duplicates, "_search", search_with_empty_first_result)
    rows = generate_vectors(singles=20, pairs=20, clump=5)
    result_df = near_duplicate_vectors(
        table(spark, rows, EMBEDDINGS.schema), index=GraphIndex(beam=10)
    )
    assert beam_widths == [10, 20]
    assert_same_rows(result_df, [(*row, 1.0) for row in brute_force_duplicates(rows)])


def test_audit_detects_missed_links_when_initial_sample_has_no_links(
    spark, monkeypatch
):
    original_search = embedding_duplicates._search

    def search_with_empty_first_result(nodes, threshold, beam):
        return original_search(nodes, threshold, beam).limit(
            0 if beam == GraphIndex().beam else 1000
        )

    monkeypatch.setattr(embedding_duplicates, "_search", search_with_empty_first_result)
    vectors = np.random.default_rng(0).normal(size=(40, 32))
    rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(
            [*vectors.tolist(), (vectors[0] + 0.01).tolist()]
        )
    ]
    result_df = near_duplicate_vectors(
        table(spark, rows, EMBEDDINGS.schema), index=GraphIndex(audit_rows=3)
    )
    assert_same_rows(result_df, [(*row, 1.0) for row in brute_force_duplicates(rows)])


def test_audited_recall_is_null_without_links(spark):
    result_df = near_duplicate_vectors(
        table(spark, [(1, [1.0, 0.0], 0), (2, [0.0, 1.0], 0)], EMBEDDINGS.schema)
    )
    assert_same_rows(result_df, [(1, 0, 1, True, None), (2, 0, 2, True, None)])


def test_robust_prune_skips_candidate_occluded_by_selected_neighbor():
    angles = np.radians([0, 10, 20, -40])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    assert robust_prune(
        vectors, np.array([0]), np.array([[2, 3, 1, 1, 0, -1]]), 3, 1.2
    ).tolist() == [[1, 3, -1]]


def test_greedy_search_from_medoids_reaches_nearly_every_node():
    vectors = l2_normalize(
        np.array([vector for _, vector, _ in generate_vectors(600, 0, 300)], np.float32)
    )
    queries = np.arange(599)
    visited = greedy_search(
        vectors, build_graph(vectors, 20, 24, 1.2), find_medoids(vectors), queries, 24
    )
    assert (visited == queries[:, None]).any(axis=1).mean() > 0.95
    assert (visited >= 0).sum(axis=1).mean() < 50


def test_handles_edge_case_rows_and_rejects_invalid_threshold(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    isolated_rows = [
        (10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)
    ]
    isolated_rows += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0], 2),
        (33, [1.0, 0.0, 0.0], 1),
    ]
    isolated_rows += [(34, [-1.0, 0.0], 1), (35, [-1.0, 0.0], 2), (None, [1.0, 0.0], 1)]
    linked_rows = [
        (3, [1.0, 0.0], 1),
        (3, [1.0, 0.0], 1),
        (2, [1.0, 0.0], 1),
        (5, [3e38, 1e37], 1),
        (4, [1e-40, 0.0], 1),
    ]
    embeddings_df = table(
        spark,
        [(*row, "mine") for row in isolated_rows + linked_rows],
        f"{EMBEDDINGS.schema}, shard string",
    )
    expected = [(vec_id, 0, vec_id, True, 1.0) for vec_id, *_ in isolated_rows] + [
        (vec_id, 3, 2, vec_id == 2, 1.0) for vec_id, *_ in linked_rows
    ]
    assert_same_rows(near_duplicate_vectors(embeddings_df), expected)
    with pytest.raises(ValueError, match="threshold"):
        near_duplicate_vectors(embeddings_df, threshold=1.5)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(table(spark, [], EMBEDDINGS.schema)).collect() == []
