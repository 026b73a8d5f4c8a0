"""Partition vectors into overlapping shards of bounded size, so that nearby vectors share at least one shard.

Oversized shards are split recursively by k-means on a sample, which avoids a global centroid table. Each vector is
assigned to its nearest centroid, and also to the next nearest if a matching vector could lie across the boundary.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    sqrt,
    try_divide,
    xxhash64,
    zip_with,
)

from tarn.llm.arrays import chain
from tarn.llm.tiles import assign_unresolved_tiles
from tarn.llm.vector_graph import fit_centroids, l2_normalize
from tarn.operators.joins import broadcast_if_small
from tarn.scratch import spill

_SAMPLE_ROWS_PER_CENTROID = 32
_ROWS_PER_TASK = 8192
_DENSE_CLUSTER_SAMPLE_ROWS = 500
# If a child shard retains more than this fraction of its parent's rows, further splitting will not help.
_STALLED_SPLIT_RATIO = 0.75


@dataclass(frozen=True)
class ShardingConfig:
    """Sharding settings. ``max_rows`` is the approximate shard size limit. Each split is fitted on about
    ``sample_rows`` of a shard's vectors and assigns every vector to up to ``overlap`` child shards.
    """

    max_rows: int = 2048
    overlap: int = 2
    sample_rows: int = 16_384


def unit_vectors(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the ``embedding`` column as an L2-normalized float64 matrix. All embeddings must have the same length."""
    return l2_normalize(
        np.asarray(pc.list_flatten(batch["embedding"]), np.float64).reshape(
            batch.num_rows, -1
        )
    )


def assign_overlapping_shards(
    vectors: DataFrame, radius: float, config: ShardingConfig, scratch_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Shard the vectors within each ``space``, returning the shard assignments and the dense cluster cores.

    The first result has a row with ``vec_id`` and ``embedding`` for each ``shard`` that a vector is assigned to.

    Two vectors match if they are within ``radius``. A dense cluster too large for one shard cannot be split without
    separating matches. Vectors within half the match angle of its centroid all match each other and need no
    comparison, so the second result gives them a common ``core``. The cluster's remaining pairs are co-located in
    shards flagged as ``tile``.
    """
    df = vectors.select(
        "vec_id",
        "embedding",
        col("space").alias("shard"),
        lit(None).cast("long").alias("of"),
    )
    leaf_shards, dense_clusters = [], []
    while True:
        is_dense_cluster = (count("*") > _STALLED_SPLIT_RATIO * F.max("of")).eqNullSafe(
            True
        )
        shard_sizes = df.groupBy("shard").agg(
            count("*").alias("size"), is_dense_cluster.alias("clump")
        )
        oversized = broadcast_if_small(
            shard_sizes.filter(col("size") > config.max_rows)
        )
        has_dense_clusters, has_splittable = oversized.agg(
            bool_or("clump"), bool_or(~col("clump"))
        ).first()
        leaf_shards.append(df.join(oversized, "shard", "anti"))
        if has_dense_clusters:
            dense_clusters.append(df.join(oversized, "shard").filter("clump"))
        if not has_splittable:
            break
        df = spill(
            _split_shards(
                df.join(oversized, "shard").filter("NOT clump"), radius, config
            ),
            scratch_dir,
        )

    assignments = reduce(DataFrame.union, leaf_shards).selectExpr(
        "vec_id", "embedding", "shard", "false AS tile"
    )
    if not dense_clusters:
        return assignments, vectors.sparkSession.sql(
            "SELECT 0L AS vec_id, 0L AS core LIMIT 0"
        )
    tiles, cores = _tile_dense_clusters(
        reduce(DataFrame.union, dense_clusters), radius, config, scratch_dir
    )
    return assignments.union(tiles), cores


def _tile_dense_clusters(
    clusters: DataFrame, radius: float, config: ShardingConfig, scratch_dir: str
) -> tuple[DataFrame, DataFrame]:
    # Cosine of half the match angle, plus a margin for rounding error.
    core_threshold = math.sqrt(1 - radius**2 / 4) + 1e-12

    def estimate_centroid(sample: pa.Table) -> pa.Table:
        vectors = unit_vectors(sample.sort_by("vec_id"))
        is_match = vectors @ vectors.T >= 1 - radius**2 / 2
        densest_mean = vectors[is_match[is_match.sum(axis=1).argmax()]].mean(
            axis=0, keepdims=True
        )
        return pa.table(
            {
                "shard": sample["shard"][:1],
                "middle": l2_normalize(densest_mean).tolist(),
            }
        )

    def dot(left: Column | str, right: Column | str) -> Column:
        return aggregate(
            zip_with(left, right, lambda a, b: a.cast("double") * b),
            lit(0.0),
            lambda acc, x: acc + x,
        )

    sample = clusters.filter(
        pmod(xxhash64("vec_id", "shard"), "size") < _DENSE_CLUSTER_SAMPLE_ROWS
    )
    centroids = broadcast_if_small(
        sample.groupBy("shard").applyInArrow(
            estimate_centroid, "shard long, middle array<double>"
        )
    )
    similarity = try_divide(
        dot("embedding", "middle"), sqrt(dot("embedding", "embedding"))
    )
    core_members = clusters.join(centroids, "shard").filter(
        similarity >= core_threshold
    )
    cores = spill(
        core_members.groupBy("vec_id").agg(F.min("shard").alias("core")), scratch_dir
    )

    members = clusters.join(cores, "vec_id", "left").withColumn(
        "root", coalesce("core", xxhash64("vec_id"))
    )
    members = spill(
        members.select(
            "vec_id", "embedding", col("shard").alias("cell"), "root", "core"
        ),
        scratch_dir,
    )
    tiles = assign_unresolved_tiles(members, "vec_id", lit(2 / config.max_rows))
    return (
        tiles.select("vec_id", "embedding", xxhash64("cell", "tile"), lit(True)),
        cores,
    )


def _split_shards(df: DataFrame, radius: float, config: ShardingConfig) -> DataFrame:
    """Assign rows to child shards, recording the size of the parent shard in the ``of`` column."""

    def fit(sample: pa.Table) -> pa.Table:
        shard_size = sample["size"][0].as_py()
        target_count = -(-2 * config.overlap * shard_size // config.max_rows)
        max_centroids = min(
            target_count,
            max(config.sample_rows // _SAMPLE_ROWS_PER_CENTROID, 4 * config.overlap),
        )
        centroids = fit_centroids(
            unit_vectors(sample.sort_by("vec_id")).astype(np.float32), max_centroids
        )
        # Deduplicate centroids that are close enough to belong to the same dense cluster.
        centroids = centroids[
            ~np.tril(_pairwise_distances(centroids) <= radius / 2, -1).any(axis=1)
        ]
        return pa.table(
            {
                "shard": sample["shard"][:1],
                "size": [shard_size],
                "centres": [centroids.tobytes()],
            }
        )

    def assign(batch: pa.Table, model: pa.Table) -> pa.Table:
        row_idx = np.empty(0, np.int64)
        centroid_idx = np.empty(0, np.int64)
        if len(batch):
            vectors = unit_vectors(batch).astype(np.float32)
            centroids = np.frombuffer(model["centres"][0].as_py(), np.float32).reshape(
                -1, vectors.shape[1]
            )
            row_idx, centroid_idx = _assign_to_centroids(
                vectors, centroids, radius, config.overlap
            )
        batch = batch.take(row_idx)
        shard = chain(
            batch["shard"].to_numpy().view(np.uint64), centroid_idx.view(np.uint64)
        ).view(np.int64)
        return pa.table(
            {name: batch[name] for name in ("vec_id", "embedding")}
            | {"shard": shard, "of": batch["size"]}
        )

    row_hash = xxhash64("vec_id", "shard")
    num_batches = ceil(col("size") / _ROWS_PER_TASK)
    sample = df.filter(pmod(row_hash, "size") < config.sample_rows)
    models = sample.groupBy("shard").applyInArrow(
        fit, "shard long, size long, centres binary"
    )
    models = models.withColumn(
        "piece", explode(sequence(lit(0), num_batches - 1))
    ).groupBy("shard", "piece")
    schema = (
        f"vec_id long, embedding {dict(df.dtypes)['embedding']}, shard long, of long"
    )
    batches = df.withColumn("piece", pmod(row_hash, num_batches)).groupBy(
        "shard", "piece"
    )
    return batches.cogroup(models).applyInArrow(assign, schema)


def _pairwise_distances(centroids: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 0))


def _assign_to_centroids(
    vectors: np.ndarray, centroids: np.ndarray, radius: float, max_assignments: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of each vector with its nearest centroid and others whose boundary is within ``radius``."""
    similarities = vectors @ centroids.T
    nearest = np.argsort(-similarities, axis=1)[:, :max_assignments]
    similarities = np.take_along_axis(similarities, nearest, axis=1)
    near_boundary = (
        similarities[:, :1] - similarities
        <= radius * _pairwise_distances(centroids)[nearest[:, :1], nearest]
    )
    return np.nonzero(near_boundary)[0], nearest[near_boundary]
