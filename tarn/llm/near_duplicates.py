"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification and union-find.

1. One pass over the texts gives each shingle set a fingerprint and band hashes. Of equal sets, only the first goes on.
2. Documents that share a band are candidates. All buckets with the same first document form one *cell*, so a group of
   near copies is verified a few times, not once per band.
3. A task compares the full sets of a cell and returns a spanning forest of its links, never the pairs.
4. A cell too large for a task is cut into blocks, and verified block by block first. Only the members that this leaves
   outside the cell's largest component are then compared with all blocks, unless too many of their shingles are theirs
   alone. A huge group of near copies, or of texts around one shared passage, so costs little and loses no link.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    sequence,
    when,
    xxhash64,
)

from tarn.llm.arrays import mix64, segment_sums
from tarn.llm.crowded_ids import HotKeys
from tarn.llm.minhash import (
    band_hashes,
    intersection_sizes,
    rows_per_band,
    shingle_sets,
    superminhash,
)
from tarn.llm.tiles import assign_block, required_block_count, assign_unresolved_tiles
from tarn.llm.union_find import (
    FOREST_SCHEMA,
    connected_components,
    build_spanning_forest,
)
from tarn.llm.words import text_chunks
from tarn.operators.joins import broadcast_if_small, with_group_summary
from tarn.scratch import checkpoint, spill, working_folder

_FINGERPRINT = ["sum", "mixed_sum"]
_SIGNATURE_SCHEMA = "given_id long, doc_id long, n_shingles long, sum long, mixed_sum long, buckets array<long>"
# A long document takes the room of one more for every so many shingles.
_SHINGLES_PER_PLACE = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents link if the Jaccard similarity of their sets of ``shingle_words`` words reaches ``threshold``.

    A pair exactly at the threshold escapes the bands with at most ``miss_chance``, and a more similar one far less
    often. ``block_documents`` bounds what one task compares; it does not change the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_chance: float = 1e-5
    block_documents: int = 512

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    def reached(self, intersection, union):
        """The comparison in whole numbers, for arrays and columns alike."""
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        return intersection * threshold.denominator >= union * threshold.numerator


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """For each row: ``doc_id``, ``n_shingles``, ``component_id`` (the least id that links reach) and ``kept``.

    Words are separated by ASCII white space, and A-Z count as a-z. A text with too few words is one shingle; one that
    is null or has no words has none and links with nothing. Shingles are compared by 64-bit hashes. The integer
    ``doc_id`` names a document: rows that repeat one get the same component, and a row without one links with nothing,
    has a null component and is kept. Other columns are ignored.
    """
    texts = docs.select(
        col("doc_id").cast("long").alias("given_id"), col("text").cast("string")
    )
    crowded = HotKeys(texts, "given_id")
    # While links are sought, each text of a crowded id goes by a hash, so that no task has to take them all.
    working_id = when(col("crowded"), xxhash64("given_id", "text")).otherwise(
        col("given_id")
    )
    texts = crowded.mark(texts).select("given_id", working_id.alias("doc_id"), "text")
    with working_folder(docs.sparkSession, "near-duplicates") as folder:
        signed = spill(_compute_signatures(texts, similarity), folder)
        linkable = signed.filter("n_shingles > 0 AND given_id IS NOT NULL")
        copies = broadcast_if_small(_find_exact_duplicates(linkable))
        members = checkpoint(_cell_members(linkable.join(copies, "doc_id", "anti")))
        candidates = texts.join(
            broadcast_if_small(members.select("doc_id").distinct()), "doc_id"
        )
        candidates = spill(
            crowded.collapse(candidates).select("doc_id", "text"), folder
        )
        links = _find_verified_links(members, candidates, similarity).union(copies)
        roots = connected_components(
            _map_links_to_input_ids(links, linkable) if crowded.exist else links
        )

        component = coalesce("root", "doc_id")
        sizes = signed.select(col("given_id").alias("doc_id"), "n_shingles")
        groups = sizes.join(
            broadcast_if_small(roots.toDF("doc_id", "root")), "doc_id", "left"
        )
        kept = component.eqNullSafe(col("doc_id"))
        return spill(
            groups.select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                kept.alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """The rows, unchanged, that have the least ``doc_id`` of their group."""
    dropped = (
        near_duplicate_groups(docs, similarity).filter("NOT kept").select("doc_id")
    )
    return docs.join(broadcast_if_small(dropped), "doc_id", "anti").to(docs.schema)


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    band_rows = rows_per_band(similarity.threshold, similarity.miss_chance)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            sets = shingle_sets(chunk["text"], similarity.shingle_words)
            buckets = band_hashes(superminhash(sets), band_rows).view(np.int64)
            offsets = np.arange(len(buckets) + 1, dtype=np.int32) * buckets.shape[1]
            yield pa.record_batch(
                {
                    "given_id": chunk["given_id"],
                    "doc_id": chunk["doc_id"],
                    "n_shingles": sets.lengths,
                    "sum": segment_sums(sets.hashes, sets.offsets).view(np.int64),
                    "mixed_sum": segment_sums(mix64(sets.hashes), sets.offsets).view(
                        np.int64
                    ),
                    "buckets": pa.ListArray.from_arrays(offsets, buckets.reshape(-1)),
                }
            )

    return texts.mapInArrow(sign, _SIGNATURE_SCHEMA)


def _find_exact_duplicates(signed: DataFrame) -> DataFrame:
    """The ``doc_id`` of each document with the same set as an earlier one, and that ``original``."""
    first = F.min("doc_id").alias("original")
    equal = with_group_summary(
        signed.select("doc_id", *_FINGERPRINT), _FINGERPRINT, [first], min_rows=2
    )
    return equal.filter("doc_id != original").select("doc_id", "original")


def _map_links_to_input_ids(links: DataFrame, signed: DataFrame) -> DataFrame:
    hashed = broadcast_if_small(
        signed.filter("doc_id != given_id").select("doc_id", "given_id").distinct()
    )
    for end in links.columns:
        named = links.join(hashed.toDF(end, "given_id"), end, "left")
        links = named.withColumn(end, coalesce("given_id", end)).drop("given_id")
    return links


def _cell_members(signed: DataFrame) -> DataFrame:
    buckets = signed.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    shared = with_group_summary(
        buckets, ["bucket"], [F.min("doc_id").alias("cell")], min_rows=2
    )
    return shared.select("cell", "doc_id", "n_shingles").distinct()


def _find_verified_links(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verified links that connect whatever the similar pairs within each cell connect."""
    share = (1 + col("n_shingles") / _SHINGLES_PER_PLACE) / similarity.block_documents
    members = checkpoint(
        with_group_summary(
            members, ["cell"], [required_block_count(share).alias("blocks")]
        )
    )
    # The cell's first document goes into every block, and so joins up those of its near copies.
    every_block = sequence(lit(0), col("blocks") - 1)
    tiles = when(col("doc_id") == col("cell"), every_block).otherwise(
        array(assign_block("doc_id", "blocks"))
    )
    links = checkpoint(
        _verify_candidates(
            members.select("cell", F.explode(tiles).alias("tile"), "doc_id"),
            texts,
            similarity,
        )
    )

    split = members.filter("blocks > 1").drop("blocks")
    if split.isEmpty():
        return links
    roots = broadcast_if_small(connected_components(links).toDF("doc_id", "root"))
    split = split.join(
        broadcast_if_small(_find_unmatchable_members(split, texts, similarity)),
        "doc_id",
        "anti",
    )
    split = checkpoint(
        split.join(roots, "doc_id", "left").withColumn(
            "root", coalesce("root", "doc_id")
        )
    )
    across_blocks = assign_unresolved_tiles(split, "doc_id", share).select(
        "cell", "tile", "doc_id"
    )
    return links.union(_verify_candidates(across_blocks, texts, similarity))


def _find_unmatchable_members(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """The members that would stay below the threshold even with a partner that had all their shared shingles."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            sets = shingle_sets(chunk["text"], similarity.shingle_words)
            ids = chunk["doc_id"].take(sets.owners)
            sizes = sets.lengths[sets.owners]
            yield pa.record_batch(
                {"doc_id": ids, "size": sizes, "shingle": sets.hashes.view(np.int64)}
            )

    return (
        texts.join(broadcast_if_small(members.select("doc_id").distinct()), "doc_id")
        .mapInArrow(explode, "doc_id long, size long, shingle long")
        .groupBy("shingle")
        .agg(
            count("*").alias("holders"),
            F.min("doc_id").alias("doc_id"),
            F.min("size").alias("size"),
        )
        .filter("holders = 1")
        .groupBy("doc_id", "size")
        .count()
        .filter(~similarity.reached(col("size") - col("count"), col("size")))
        .select("doc_id")
    )


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def link(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        sets = shingle_sets(tile["text"], similarity.shingle_words)
        shared = intersection_sizes(sets)
        similar = similarity.reached(
            shared, sets.lengths[:, None] + sets.lengths - shared
        )
        return build_spanning_forest(
            tile["doc_id"].to_numpy(), *np.nonzero(np.triu(similar, 1))
        )

    return (
        texts.join(broadcast_if_small(tiles), "doc_id")
        .groupBy("cell", "tile")
        .applyInArrow(link, FOREST_SCHEMA)
    )
