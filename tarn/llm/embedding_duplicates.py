"""Near-duplicate vector detection using a robust-pruned proximity graph.

1. Deduplicate identical vectors, keeping the lowest id and the number of copies.
2. Partition the vectors into overlapping cluster shards (``vector_shards``) and build a graph for each shard.
3. Merge each vector's neighbour lists across its shards. Its nearest match in each shard is also replicated to its
   other shards, which reconnects groups split by a shard boundary.
4. Run a range search for every vector over the merged graph within each of its shards. A pair is counted only in the
   first shard that contains both vectors. Shards return counts and a spanning forest, never the pairs themselves.
5. Audit recall by comparing samples against all vectors by brute force, until enough sampled vectors have links or the
   data is exhausted. If recall is too low, retry the search with more overlap and a wider beam.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    flatten,
    forall,
    lit,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from tarn.llm.arrays import explode_indices
from tarn.llm.crowded_ids import HotKeys
from tarn.llm.union_find import connected_components, find_min_roots
from tarn.llm.vector_graph import (
    build_adjacency_lists,
    build_graph,
    range_search,
    chunk_slices,
)
from tarn.llm.vector_shards import (
    ShardingConfig,
    assign_overlapping_shards,
    unit_vectors,
)
from tarn.operators.joins import broadcast_if_small, with_group_summary
from tarn.scratch import spill, working_folder

_FINGERPRINT = ["hash", "second_hash"]
_MAX_ATTEMPTS = 3
# The audit's sample size doubles each round, up to this multiple of the initial size.
_LARGEST_BLOCK = 8


@dataclass(frozen=True)
class GraphIndex:
    """Graph index settings: maximum ``degree`` per node and shard, pruning factor ``alpha``, and search ``beam`` width.

    The recall audit samples ``audit_rows`` vectors, then keeps sampling until ``audit_linked`` of them have links or
    the data is exhausted. Both overall and mean per-vector recall must reach ``min_recall``. The audit gets more
    expensive as links get rarer.
    """

    sharding: ShardingConfig = ShardingConfig()
    degree: int = 20
    beam: int = 24
    alpha: float = 1.2
    audit_rows: int = 2000
    min_recall: float = 0.9
    audit_linked: int = 100

    def widened(self) -> "GraphIndex":
        sharding = replace(self.sharding, overlap=self.sharding.overlap + 1)
        return replace(
            self, sharding=sharding, degree=2 * self.degree, beam=2 * self.beam
        )


def near_duplicate_vectors(
    rows: DataFrame, threshold: float = 0.98, index: GraphIndex = GraphIndex()
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity (float64) is at least ``threshold``.

    For each row, returns its ``vec_id``, ``n_links`` to other rows, ``component_id`` (the lowest id in its connected
    component), ``kept`` and the run's ``audited_recall``, which is null if no two distinct vectors are linked. Raises
    ``RuntimeError`` if recall is still too low after retries.

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros, or contains a null or
    non-finite value. Vectors of different dimensions are never linked. The integer ``vec_id`` identifies a vector: rows
    with the same id count once, using one of their vectors, and share its result. Other columns are ignored.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    rows = rows.select(col("vec_id").cast("long"), "label", "embedding")
    with working_folder(rows.sparkSession, "vectors") as folder:
        valid_rows = spill(_prepare_vectors(rows), folder)
        aggs = [F.min("vec_id").alias("original"), count("*").alias("copies")]
        duplicates = with_group_summary(
            valid_rows.select("vec_id", *_FINGERPRINT), _FINGERPRINT, aggs, min_rows=2
        )
        duplicates = broadcast_if_small(duplicates.drop(*_FINGERPRINT))
        vectors = (
            _with_canonical_id(valid_rows, duplicates)
            .filter("vec_id = original")
            .drop("original", *_FINGERPRINT)
        )

        links, recall = _find_links_with_recall_check(vectors, threshold, index, folder)
        roots = connected_components(
            links.filter("vec_id != root").select("vec_id", "root")
        )
        link_counts = links.groupBy(col("vec_id").alias("node")).agg(
            F.sum("links").alias("links")
        )
        results = broadcast_if_small(
            link_counts.join(roots, "node", "left").withColumnRenamed(
                "node", "original"
            )
        )

        component_id = coalesce("root", "original")
        return (
            _with_canonical_id(rows.select("vec_id"), duplicates)
            .join(results, "original", "left")
            .select(
                "vec_id",
                (zeroifnull("links") + col("copies") - 1).alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("vec_id")).alias("kept"),
                lit(recall).cast("double").alias("audited_recall"),
            )
        )


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    """Keep one valid row per id, shuffling only duplicate ids. Vectors in the same ``space`` are comparable."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_rows = rows.dropna().filter(
        is_finite & exists("embedding", lambda value: value != 0)
    )
    flagged = HotKeys(rows, "vec_id", few=1).mark(valid_rows)
    deduplicated = (
        flagged.filter("crowded")
        .groupBy("vec_id")
        .agg(F.min(struct("label", "embedding")).alias("row"))
    )
    valid_rows = (
        flagged.filter("NOT crowded")
        .drop("crowded")
        .union(deduplicated.select("vec_id", "row.*"))
    )
    space = xxhash64("label", F.size("embedding"))
    hashes = [
        xxhash64(space, "embedding").alias("hash"),
        xxhash64("embedding", space).alias("second_hash"),
    ]
    return valid_rows.select("vec_id", space.alias("space"), "embedding", *hashes)


def _with_canonical_id(rows: DataFrame, duplicates: DataFrame) -> DataFrame:
    defaults = {
        "original": coalesce("original", "vec_id"),
        "copies": coalesce("copies", lit(1)),
    }
    return rows.join(duplicates, "vec_id", "left").withColumns(defaults)


def _find_links_with_recall_check(
    vectors: DataFrame, threshold: float, index: GraphIndex, folder: str
) -> tuple[DataFrame, float | None]:
    query_ids, true_counts = _sample_ground_truth(vectors, threshold, index)
    for _ in range(_MAX_ATTEMPTS):
        sharded, cores = assign_overlapping_shards(
            vectors, math.sqrt(2 - 2 * threshold), index.sharding, folder
        )
        nodes = _merge_neighbour_lists(
            spill(_build_shard_graphs(sharded, threshold, index), folder)
        ).join(vectors.drop("space"), "vec_id")
        matches = _search(nodes.join(cores, "vec_id", "left"), threshold, index.beam)
        links = spill(
            (
                matches
                if cores.isEmpty()
                else matches.union(_link_within_cores(vectors, cores, folder))
            ),
            folder,
        )
        if not query_ids:
            return links, None

        query_counts = (
            links.filter(col("vec_id").isin(query_ids))
            .groupBy("vec_id")
            .agg(F.sum("partners"))
        )
        counts_by_id = dict(query_counts.collect())
        found_counts = np.minimum(
            [counts_by_id.get(query_id, 0) for query_id in query_ids], true_counts
        )
        recall = float(
            min(
                found_counts.sum() / true_counts.sum(),
                (found_counts / true_counts).mean(),
            )
        )
        if recall >= index.min_recall:
            return links, recall
        index = index.widened()
    raise RuntimeError(
        f"The audited recall is only {recall:.3f}; use larger shards, more overlap or a wider beam"
    )


def _build_shard_graphs(
    sharded: DataFrame, threshold: float, index: GraphIndex
) -> DataFrame:
    """Return each vector's ``neighbours`` per shard, with the nearest as ``partner`` if it meets ``threshold``."""

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        vectors = unit_vectors(shard).astype(np.float32)
        graph = build_graph(vectors, index.degree, index.beam, index.alpha)
        offsets = np.append(0, np.cumsum((graph >= 0).sum(axis=1))).astype(np.int32)
        has_match = (graph[:, 0] >= 0) & (
            np.einsum("ij,ij->i", vectors, vectors[graph[:, 0]]) >= threshold
        )
        return pa.table(
            {name: shard[name] for name in ("vec_id", "shard", "tile")}
            | {"neighbours": pa.ListArray.from_arrays(offsets, ids[graph[graph >= 0]])}
            | {"partner": pa.array(ids[graph[:, 0]], mask=~has_match)}
        )

    schema = (
        "vec_id long, shard long, tile boolean, neighbours array<long>, partner long"
    )
    return sharded.groupBy("shard").applyInArrow(build_shard_graph, schema)


def _merge_neighbour_lists(shard_graphs: DataFrame) -> DataFrame:
    """Collect each vector's ``neighbours`` and ``shards``. Tiles already cover every pair, so they get no replicas."""
    clustered = shard_graphs.filter("NOT tile")
    nearest_matches = clustered.select("vec_id", "partner").dropna().distinct()
    replicas = (
        clustered.select("vec_id", "shard")
        .join(nearest_matches, "vec_id")
        .select("partner", "shard", lit(None))
    )
    neighbours = sort_array(array_distinct(flatten(collect_list("neighbours"))))
    assignments = shard_graphs.select("vec_id", "shard", "neighbours").union(replicas)
    return assignments.groupBy("vec_id").agg(
        neighbours.alias("neighbours"), collect_set("shard").alias("shards")
    )


def _search(nodes: DataFrame, threshold: float, beam: int) -> DataFrame:
    """Return the match count (``partners``), copy-weighted count (``links``) and ``root`` per linked vector and shard."""

    def search_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        copies = shard["copies"].to_numpy()
        size = len(shard)
        sources, neighbours = _flatten_lists(shard["neighbours"])
        targets = np.minimum(np.searchsorted(ids, neighbours), size - 1)
        in_shard = ids[targets] == neighbours
        graph = build_adjacency_lists(size, sources[in_shard], targets[in_shard])
        left, right = _deduplicate_shard_pairs(
            shard, *range_search(unit_vectors(shard), graph, threshold, beam)
        )

        match_counts = np.bincount(left, minlength=size) + np.bincount(
            right, minlength=size
        )
        links = (
            np.bincount(left, copies[right], size)
            + np.bincount(right, copies[left], size)
        ).astype(np.int64)
        roots = ids[find_min_roots(size, left, right)]
        return pa.table(
            {"vec_id": ids, "partners": match_counts, "links": links, "root": roots}
        ).filter(match_counts > 0)

    sharded = nodes.withColumn("shard", explode("shards"))
    return sharded.groupBy("shard").applyInArrow(
        search_shard, "vec_id long, partners long, links long, root long"
    )


def _link_within_cores(vectors: DataFrame, cores: DataFrame, folder: str) -> DataFrame:
    """Return links within cores in the same format as ``_search``. Each core is a clique, so no search is needed."""
    members = spill(vectors.select("vec_id", "copies").join(cores, "vec_id"), folder)
    aggs = [
        count("*").alias("size"),
        F.sum("copies").alias("all_copies"),
        F.min("vec_id").alias("root"),
    ]
    return with_group_summary(members, ["core"], aggs).selectExpr(
        "vec_id", "size - 1", "all_copies - copies", "root"
    )


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of each list element."""
    return (
        explode_indices(pc.list_value_length(lists).to_numpy())[0],
        pc.list_flatten(lists).to_numpy(),
    )


def _deduplicate_shard_pairs(
    shard: pa.Table, one: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs whose vectors share a core or a lower-numbered shard."""
    in_same_core = (
        pc.equal(shard["core"].take(one), shard["core"].take(other))
        .fill_null(False)
        .to_numpy()
    )
    one = one[~in_same_core]
    other = other[~in_same_core]
    row_idx, shard_ids = _flatten_lists(shard["shards"])
    is_earlier = shard_ids < shard["shard"][0].as_py()
    earlier_shards, col_idx = np.unique(shard_ids[is_earlier], return_inverse=True)
    membership = np.zeros((len(shard), len(earlier_shards)), bool)
    membership[row_idx[is_earlier], col_idx] = True
    bitsets = np.packbits(membership, axis=1)
    is_duplicate = np.zeros(len(one), bool)
    for chunk in chunk_slices(len(one), bitsets.shape[1]):
        is_duplicate[chunk] = (bitsets[one[chunk]] & bitsets[other[chunk]]).any(axis=1)
    return one[~is_duplicate], other[~is_duplicate]


def _sample_ground_truth(
    vectors: DataFrame, threshold: float, index: GraphIndex
) -> tuple[list[int], np.ndarray]:
    """Collect ``_brute_force`` results for as many deterministic samples as the recall audit needs."""
    candidates = vectors.withColumn("draw", xxhash64("vec_id"))
    sample_size = index.audit_rows
    query_ids = []
    match_counts = []
    is_unsampled = lit(True)
    while True:
        sample = (
            candidates.filter(is_unsampled).orderBy("draw").limit(sample_size).toArrow()
        )
        ids, counts = _brute_force(sample, vectors, threshold)
        query_ids += ids
        match_counts.append(counts)
        if len(query_ids) >= index.audit_linked or len(sample) < max(sample_size, 1):
            return query_ids, np.concatenate(match_counts)
        # xxhash64 is bijective on a single long, so no other id can tie with the last one sampled.
        is_unsampled = col("draw") > pc.max(sample["draw"]).as_py()
        sample_size = min(2 * sample_size, _LARGEST_BLOCK * index.audit_rows)


def _brute_force(
    sample: pa.Table, vectors: DataFrame, threshold: float
) -> tuple[list[int], np.ndarray]:
    """Compare the sample against all vectors, returning the sampled ids that have matches and their match counts."""

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = sample["vec_id"].to_numpy()
        spaces = sample["space"].to_numpy()
        counts = np.zeros(len(sample), np.int64)
        for batch in batches:
            for space in np.intersect1d(spaces, batch["space"]):
                query_idx = np.flatnonzero(spaces == space)
                candidates = batch.filter(pc.equal(batch["space"], space))
                query_vectors = unit_vectors(sample.take(query_idx))
                candidate_vectors = unit_vectors(candidates)
                for chunk in chunk_slices(len(candidates), len(query_idx)):
                    not_self = (
                        ids[query_idx, None] != candidates["vec_id"].to_numpy()[chunk]
                    )
                    counts[query_idx] += (
                        (query_vectors @ candidate_vectors[chunk].T >= threshold)
                        & not_self
                    ).sum(axis=1)
        yield pa.record_batch(
            {"vec_id": ids[counts > 0], "partners": counts[counts > 0]}
        )

    totals = (
        vectors.mapInArrow(count_matches, "vec_id long, partners long")
        .groupBy("vec_id")
        .sum("partners")
        .toArrow()
    )
    return totals[0].to_pylist(), totals[1].to_numpy()
