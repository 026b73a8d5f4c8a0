"""Detect verbatim or edited benchmark items in training text using rare n-gram seeds and Smith-Waterman alignment.

An item's n-gram is *rare* if it is unlikely to occur by chance, given the corpus-wide frequencies of its words. Its
observed count is ignored, so an item that leaked into a million documents keeps its seeds. Seeds are matched to the
texts with a map-side hash join, and only the passages around each hit are aligned.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, struct, xxhash64

from tarn.llm.alignment import GAP, MATCH, align
from tarn.llm.arrays import (
    HashIndex,
    count_distinct,
    deduplicate_per_owner,
    lengths_to_offsets,
    run_starts,
    explode_indices,
)
from tarn.llm.words import Words, tokenize_and_stem, text_chunks, valid_text
from tarn.operators.joins import broadcast_if_small
from tarn.scratch import checkpoint

_MATCH_COLUMNS = ("score", "first_word", "end_word", "item_words")
# Approximate number of (hit, item) pairs per batch when joining hits to the items that contain their seed.
_PAIRS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class LeakRule:
    """Leak detection thresholds. An alignment is a leak if it reaches ``min_similarity`` times a verbatim copy's score.

    The required score is floored at ``min_words`` matching words and capped at ``passage_words``, regardless of item
    length. Seeds are n-grams of ``seed_words`` words whose probability of occurring by chance at a given position is at
    most ``seed_chance``. For items with at least ``min_words`` words, the rarer half of the n-grams are always seeds.

    An exact match containing a seed is also a leak if it spans ``excerpt_words`` words, excluding internal repetition,
    or covers an entire item that is longer than the seed. A seed alone is indistinguishable from a common phrase.
    """

    min_similarity: float = 0.45
    min_words: int = 7
    passage_words: int = 50
    seed_words: int = 3
    seed_chance: float = 1e-7
    excerpt_words: int = 13

    def needed_score(self, item_words: int) -> float:
        return MATCH * max(
            self.min_words, min(self.min_similarity * item_words, self.passage_words)
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_bytes: int = 8 * 1024**2,
) -> DataFrame:
    """Return the best alignment for each (``doc_id``, ``item_id``) where the item's ``text`` leaked into the document.

    ``similarity`` is the alignment ``score`` divided by the score of a verbatim copy. ``first_word`` and ``end_word``
    give the zero-based, end-exclusive word range in the document. Ties go to the earliest alignment. Words are runs of
    letters and digits, and case and punctuation are ignored. Null and empty texts never match, duplicate rows count
    once, null ids are treated as a single id, and other columns are ignored.

    The benchmark is broadcast in blocks of about ``block_bytes``. Each block requires two scans of the corpus.
    """
    texts = docs.select("doc_id", valid_text())
    items = (
        benchmark.select("item_id", valid_text())
        .filter(col("text").isNotNull())
        .distinct()
    )
    num_blocks = max(
        1,
        math.ceil(
            (items.agg(F.sum(octet_length("text"))).first()[0] or 0) / block_bytes
        ),
    )
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    matches = reduce(
        DataFrame.union,
        (_search(texts, items.filter(block_id == i), rule) for i in range(num_blocks)),
    )

    best_match = F.max(
        struct("score", (-col("first_word")).alias("earliness"), *_MATCH_COLUMNS[1:])
    )
    similarity = col("best.score") / (MATCH * col("best.item_words"))
    return (
        matches.groupBy("doc_id", "item_id")
        .agg(best_match.alias("best"))
        .select(
            "doc_id",
            "item_id",
            similarity.alias("similarity"),
            "best.score",
            "best.first_word",
            "best.end_word",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop documents that contain a benchmark item, leaving the remaining rows unchanged."""
    leaked_ids = broadcast_if_small(
        find_leaks(docs, benchmark, rule)
        .select(col("doc_id").alias("leaked"))
        .distinct()
    )
    return docs.join(
        leaked_ids, docs["doc_id"].eqNullSafe(leaked_ids["leaked"]), "anti"
    )


def _search(texts: DataFrame, block: DataFrame, rule: LeakRule) -> DataFrame:
    table = block.toArrow()
    item_ids = table["item_id"].combine_chunks()
    (words,) = tokenize_and_stem(table["text"])
    seeds = _select_rare_seeds(words, _word_frequencies(texts, words.hashes), rule)
    broadcast_items = texts.sparkSession.sparkContext.broadcast(
        (words.hashes, words.offsets, seeds)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, offsets, seeds = broadcast_items.value
        index = _SeedIndex(Words(hashes, offsets), *seeds, rule)
        for chunk in text_chunks(batches):
            if leaks := list(index.leaks(*tokenize_and_stem(chunk["text"]))):
                text_idx, item_idx, *match_values = np.array(leaks).T
                ids = {
                    "doc_id": chunk["doc_id"].take(text_idx),
                    "item_id": item_ids.take(item_idx),
                }
                yield pa.record_batch(ids | dict(zip(_MATCH_COLUMNS, match_values)))

    fields = [
        texts.dtypes[0],
        block.dtypes[0],
        *((name, "long") for name in _MATCH_COLUMNS),
    ]
    matches = checkpoint(
        texts.mapInArrow(
            search_partition, ", ".join(f"{name} {dtype}" for name, dtype in fields)
        )
    )
    broadcast_items.unpersist()
    return matches


def _word_frequencies(texts: DataFrame, words: np.ndarray) -> np.ndarray:
    """Return the relative corpus frequency of each of ``words``, with add-one smoothing."""
    vocabulary, vocab_idx = np.unique(words, return_inverse=True)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the words in one partition, using the last slot for out-of-vocabulary words."""
        index = HashIndex(vocabulary)
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for chunk in text_chunks(batches):
            np.add.at(counts, index.find(tokenize_and_stem(chunk["text"])[0].hashes), 1)
        yield pa.record_batch(
            {"slot": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_words, "slot long, count long"
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
    counts = np.ones(len(vocabulary) + 1)
    counts[totals["slot"].to_numpy()] += totals["count"].to_numpy()
    return counts[vocab_idx] / counts.sum()


def _select_rare_seeds(
    items: Words, frequencies: np.ndarray, rule: LeakRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and item index of each seed, deduplicated per item and sorted by hash."""
    ngrams = items.ngrams(rule.seed_words)
    item_idx, positions = explode_indices(ngrams.lengths)
    probs = np.prod(
        [
            frequencies[items.offsets[item_idx] + positions + i]
            for i in range(rule.seed_words)
        ],
        axis=0,
    )
    median = probs[np.lexsort((probs, item_idx))][
        ngrams.offsets[item_idx] + ngrams.lengths[item_idx] // 2
    ]
    is_rare = probs <= np.maximum(
        rule.seed_chance, median * (items.lengths[item_idx] >= rule.min_words)
    )
    item_idx, hashes = deduplicate_per_owner(item_idx[is_rare], ngrams.hashes[is_rare])
    order = np.argsort(hashes)
    return hashes[order], item_idx[order].astype(np.int32)


class _SeedIndex:
    def __init__(
        self, items: Words, hashes: np.ndarray, item_idx: np.ndarray, rule: LeakRule
    ):
        distinct_hashes, self._uses = count_distinct(hashes)
        self._index, self._first_use = HashIndex(distinct_hashes), lengths_to_offsets(
            self._uses
        )
        self._items = items
        self._item = item_idx
        self._rule = rule
        # Maximum alignment span: the item length plus enough insertions to cancel out the score of a verbatim copy.
        self._reach = items.lengths + items.lengths * MATCH // GAP

    def leaks(self, texts: Words) -> Iterator[tuple[int, ...]]:
        """Yield the text index, item index and ``_MATCH_COLUMNS`` values of each passage that qualifies as a leak."""
        for hits in self._hits(texts.ngrams(self._rule.seed_words)):
            for text_idx, item_idx, start, end, positions in zip(
                *self._passages(*hits)
            ):
                item = self._items.of(item_idx)
                passage = texts.of(text_idx)[start:end]
                min_score = self._rule.needed_score(len(item))
                overlap = np.isin(item, passage).sum()
                may_quote = overlap >= min(self._rule.excerpt_words, len(item))
                alignment = (
                    align(item, passage) if MATCH * overlap >= min_score else None
                )
                if (alignment and alignment[0] >= min_score) or (
                    may_quote and self._quotes(item, passage, positions - start)
                ):
                    score, match_start, match_end = alignment or align(item, passage)
                    yield text_idx, item_idx, score, start + match_start, start + match_end, len(
                        item
                    )

    def _quotes(self, item: np.ndarray, passage: np.ndarray, hits: np.ndarray) -> bool:
        """Return whether an excerpt of the item, or an entire short item, appears verbatim around any of ``hits``."""
        length = min(self._rule.excerpt_words, len(item))
        seed_words = self._rule.seed_words
        if length <= seed_words or len(passage) < length:
            return False

        def hash_ngrams(words: np.ndarray, n: int) -> np.ndarray:
            return Words(words, lengths_to_offsets([len(words)])).ngrams(n).hashes

        cumulative_hits = lengths_to_offsets(np.bincount(hits, minlength=len(passage)))
        starts = np.arange(len(passage) - length + 1)
        has_seed = (
            cumulative_hits[starts + length - seed_words + 1] > cumulative_hits[starts]
        )
        match_starts = np.flatnonzero(
            np.isin(hash_ngrams(item, length), hash_ngrams(passage, length)[has_seed])
        )
        if length == len(item) or not len(match_starts):
            return len(match_starts) > 0
        excerpts = np.split(match_starts, 1 + np.flatnonzero(np.diff(match_starts) > 1))
        excerpt_ngrams = (
            hash_ngrams(item[excerpt[0] : excerpt[-1] + length], seed_words)
            for excerpt in excerpts
        )
        return any(
            len(np.unique(hashes)) > length - seed_words for hashes in excerpt_ngrams
        )

    def _hits(
        self, ngrams: Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the text index, item index and text position of each seed hit, in batches that never split an item.

        A phrase such as a shared instruction can be frequent in the texts and also appear in many items. Each item
        matches a given position at most once, so batches stay small even in that case.
        """
        slots = self._index.find(ngrams.hashes)
        hit_positions = np.flatnonzero(slots >= 0)
        hit_positions = hit_positions[np.argsort(slots[hit_positions])]
        matched_slots, counts = count_distinct(slots[hit_positions])
        hit_offsets = lengths_to_offsets(counts)

        seeds, posting_idx = explode_indices(self._uses[matched_slots])
        item_idx = self._item[self._first_use[matched_slots][seeds] + posting_idx]
        order = np.argsort(item_idx)
        item_starts = np.flatnonzero(run_starts(item_idx[order]))
        batch_starts = item_starts[
            run_starts(
                lengths_to_offsets(counts[seeds[order]])[item_starts]
                // _PAIRS_PER_BATCH
            )
        ]
        for batch in np.split(order, batch_starts)[1:]:
            pair_idx, hit_idx = explode_indices(counts[seeds[batch]])
            positions = hit_positions[hit_offsets[seeds[batch]][pair_idx] + hit_idx]
            text_idx = np.searchsorted(ngrams.offsets, positions, side="right") - 1
            yield text_idx, item_idx[batch][pair_idx], positions - ngrams.offsets[
                text_idx
            ]

    def _passages(
        self, text_idx: np.ndarray, item_idx: np.ndarray, positions: np.ndarray
    ) -> tuple[Iterable, ...]:
        """Merge overlapping alignment windows around hits and return each window's text, item, start, end and hits."""
        order = np.lexsort((positions, item_idx, text_idx))
        text_idx = text_idx[order]
        item_idx = item_idx[order]
        positions = positions[order]
        starts = np.maximum(positions - self._reach[item_idx], 0)
        ends = positions + self._reach[item_idx]
        is_first_hit = run_starts(text_idx, item_idx) | (starts >= np.roll(ends, 1))
        hits = np.split(positions, np.flatnonzero(is_first_hit)[1:])
        return (
            text_idx[is_first_hit],
            item_idx[is_first_hit],
            starts[is_first_hit],
            ends[np.roll(is_first_hit, -1)],
            hits,
        )
