"""A flat proximity graph with robust pruning (Subramanya et al., "DiskANN", 2019) over the vectors of one shard.

A graph is stored as a matrix with one adjacency list per row, padded with -1. Vectors are L2-normalized and compared
by cosine distance (1 - cosine similarity). All functions are vectorized over batches of nodes.
"""

from collections.abc import Iterator

import numpy as np

from tarn.llm.arrays import count_distinct, lengths_to_offsets, explode_indices

_INSERT_BATCH_SIZE = 128
_ENTRY_POINTS = 8
_KMEANS_ITERATIONS = 6
# Maximum number of elements in a gathered intermediate array.
_VALUES_PER_CHUNK = 1 << 21


def chunk_slices(num_rows: int, values_per_row: int) -> Iterator[slice]:
    step = max(1, _VALUES_PER_CHUNK // max(values_per_row, 1))
    return (slice(start, start + step) for start in range(0, num_rows, step))


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length, dividing by the largest component first to avoid overflow and underflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_centroids(vectors: np.ndarray, max_centroids: int) -> np.ndarray:
    """Fit up to ``max_centroids`` centroids using spherical k-means with a fixed seed."""
    centroids = vectors[
        np.random.default_rng(0).permutation(len(vectors))[:max_centroids]
    ]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        for chunk in chunk_slices(len(vectors), len(centroids)):
            nearest = (vectors[chunk] @ centroids.T).argmax(axis=1)
            sums += (nearest == np.arange(len(centroids))[:, None]).astype(
                vectors.dtype
            ) @ vectors[chunk]
        if sums.any():
            centroids = l2_normalize(sums[sums.any(axis=1)])
    return centroids


def find_medoids(vectors: np.ndarray) -> np.ndarray:
    """Return the medoids used as search entry points. Using several avoids getting stuck in one dense cluster."""
    return np.unique((vectors @ fit_centroids(vectors, _ENTRY_POINTS).T).argmax(axis=0))


def build_graph(
    vectors: np.ndarray, max_degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build the graph in growing batches: search for each new node, prune the visited nodes, and add reverse edges."""
    num_nodes = len(vectors)
    entry_points = find_medoids(vectors)
    # Adjacency lists may grow to twice the maximum degree before they are pruned again.
    graph = np.full((num_nodes, 2 * max_degree), -1)
    insert_order = np.random.default_rng(0).permutation(num_nodes)
    num_inserted = 0
    while num_inserted < num_nodes:
        nodes = insert_order[
            num_inserted : num_inserted
            + min(max(num_inserted, _ENTRY_POINTS), _INSERT_BATCH_SIZE)
        ]
        visited = greedy_search(vectors, graph, entry_points, nodes, beam_width)
        neighbours = robust_prune(
            vectors, nodes, np.hstack([visited, graph[nodes]]), max_degree, alpha
        )
        graph[nodes] = _pad_rows(neighbours, graph.shape[1])

        targets, target_idx = np.unique(
            neighbours[neighbours >= 0], return_inverse=True
        )
        incoming = build_adjacency_lists(
            len(targets), target_idx, nodes[np.nonzero(neighbours >= 0)[0]]
        )
        adjacency = _distinct_per_row(np.hstack([graph[targets], incoming]))
        overflows = (adjacency[:, graph.shape[1] :] >= 0).any(axis=1)
        graph[targets] = adjacency[:, : graph.shape[1]]
        pruned = robust_prune(
            vectors, targets[overflows], adjacency[overflows], max_degree, alpha
        )
        graph[targets[overflows]] = _pad_rows(pruned, graph.shape[1])
        num_inserted += len(nodes)
    return robust_prune(vectors, np.arange(num_nodes), graph, max_degree, alpha)


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    max_degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``max_degree`` neighbours for each node, nearest first.

    A candidate is skipped if it is closer, by a given factor, to a selected neighbour than to the node. The first pass
    uses a factor of 1, which leaves room for long-range edges out of a dense cluster. The second uses ``alpha``.
    """
    selected = np.full((len(nodes), max_degree), -1)
    candidates = _distinct_per_row(
        np.where(candidates == nodes[:, None], -1, candidates)
    )
    candidates = candidates[:, : max(1, (candidates >= 0).sum(axis=1).max(initial=0))]
    for chunk in chunk_slices(
        len(nodes), candidates.shape[1] * max(candidates.shape[1], vectors.shape[1])
    ):
        pool = candidates[chunk]
        points = vectors[candidates[chunk]]
        distances = np.where(
            pool >= 0, _distances(points, vectors[nodes[chunk]]), np.inf
        )
        pairwise_distances = 1 - points @ points.transpose(0, 2, 1)
        dist_to_selected = np.full(pool.shape, np.inf, np.float32)
        num_selected = np.zeros(len(pool), np.int64)
        for factor in (1.0, alpha):
            rows = np.flatnonzero(num_selected < max_degree)
            while len(rows):
                eligible_dists = np.where(
                    factor * dist_to_selected[rows] > distances[rows],
                    distances[rows],
                    np.inf,
                )
                has_candidate = np.isfinite(eligible_dists.min(axis=1))
                rows = rows[has_candidate]
                nearest = eligible_dists.argmin(axis=1)[has_candidate]
                selected[chunk][rows, num_selected[rows]] = pool[rows, nearest]
                dist_to_selected[rows] = np.minimum(
                    dist_to_selected[rows], pairwise_distances[rows, nearest]
                )
                distances[rows, nearest] = np.inf
                num_selected[rows] += 1
                rows = rows[num_selected[rows] < max_degree]
    return selected


def greedy_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Return the nodes visited by each query's beam search, which always expands the nearest unvisited beam node."""
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, -1] = True
    rows, path = np.arange(len(queries)), []
    candidates = np.broadcast_to(entry_points, (len(rows), len(entry_points)))
    # The beam, sorted by distance. A visited node keeps its slot and distance, but its ID is set to -1.
    unvisited = np.empty((len(rows), 0), np.int64)
    distances = np.empty((len(rows), 0), np.float32)
    while len(rows):
        is_new = ~seen[rows[:, None], candidates]
        seen[rows[:, None], candidates] = True
        new_distances = np.where(
            is_new, _distances(vectors[candidates], vectors[queries[rows]]), np.inf
        )
        unvisited = np.hstack([unvisited, np.where(is_new, candidates, -1)])
        distances = np.hstack([distances, new_distances])
        nearest = (
            np.argsort(distances, axis=1)[:, :beam_width]
            + np.arange(len(rows))[:, None] * distances.shape[1]
        )
        nearest_unvisited = unvisited.take(nearest)
        is_active = (nearest_unvisited >= 0).any(axis=1)
        rows = rows[is_active]
        unvisited = nearest_unvisited[is_active]
        distances = distances.take(nearest[is_active])

        next_idx = np.arange(len(rows)), (unvisited >= 0).argmax(axis=1)
        path.append(np.full(len(queries), -1))
        path[-1][rows], candidates = unvisited[next_idx], graph[unvisited[next_idx]]
        unvisited[next_idx] = -1
    return np.column_stack(path)


def range_search(
    vectors: np.ndarray, graph: np.ndarray, threshold: float, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node pairs found to have a cosine similarity of at least ``threshold``, smaller ID first.

    A single-precision greedy search from the medoids locates each node's neighbourhood. The search then follows the
    incoming and outgoing edges of every match until no new match is found. The number of matches per node is
    therefore unbounded, and each match is verified at the precision of ``vectors``.
    """
    num_nodes = len(vectors)
    vectors_f32 = vectors.astype(np.float32)
    entry_points = find_medoids(vectors_f32)
    sources = np.nonzero(graph >= 0)[0]
    targets = graph[graph >= 0]
    edges, _ = count_distinct(
        np.concatenate([sources * num_nodes + targets, targets * num_nodes + sources])
    )
    degrees = np.bincount(edges // num_nodes, minlength=num_nodes)
    neighbours = edges % num_nodes
    edge_offsets = lengths_to_offsets(degrees)

    pairs = []
    for query_chunk in chunk_slices(
        num_nodes, max(num_nodes, graph.shape[1] * vectors.shape[1])
    ):
        queries = np.arange(num_nodes)[query_chunk]
        rows = np.arange(len(queries))
        discovered = np.zeros((len(queries), num_nodes + 1), bool)
        examined = np.zeros((len(queries), num_nodes + 1), bool)
        discovered[
            rows[:, None],
            greedy_search(vectors_f32, graph, entry_points, queries, beam_width),
        ] = True
        discovered[rows, queries] = examined[:, -1] = True
        while len((frontier := np.nonzero(discovered & ~examined))[0]):
            examined |= discovered
            for chunk in chunk_slices(
                len(frontier[0]), max(vectors.shape[1], 2 * graph.shape[1])
            ):
                row, node = frontier[0][chunk], frontier[1][chunk]
                is_match = (
                    np.einsum("ij,ij->i", vectors[queries[row]], vectors[node])
                    >= threshold
                )
                row, node = row[is_match], node[is_match]
                pairs.append(
                    np.minimum(queries[row], node) * num_nodes
                    + np.maximum(queries[row], node)
                )
                match_idx, edge_idx = explode_indices(degrees[node])
                discovered[
                    row[match_idx], neighbours[edge_offsets[node][match_idx] + edge_idx]
                ] = True
    left, right = np.divmod(count_distinct(np.concatenate(pairs))[0], num_nodes)
    return left[left != right], right[left != right]


def build_adjacency_lists(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Convert an edge list to padded adjacency lists."""
    degrees = np.bincount(sources, minlength=num_nodes)
    graph = np.full((num_nodes, degrees.max(initial=1)), -1)
    graph[explode_indices(degrees)] = targets[np.argsort(sources, kind="stable")]
    return graph


def _distances(points: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the cosine distances from each query to the corresponding row of ``points``."""
    return 1 - (points @ queries[:, :, None])[:, :, 0]


def _pad_rows(adjacency: np.ndarray, width: int) -> np.ndarray:
    return np.pad(
        adjacency, ((0, 0), (0, width - adjacency.shape[1])), constant_values=-1
    )


def _distinct_per_row(adjacency: np.ndarray) -> np.ndarray:
    """Deduplicate the nodes in each row and move the padding to the end."""
    adjacency = np.sort(adjacency, axis=1)
    adjacency[:, 1:][adjacency[:, 1:] == adjacency[:, :-1]] = -1
    return np.sort(adjacency, axis=1)[:, ::-1]
