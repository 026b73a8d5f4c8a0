"""Extract the main text of web pages by removing each site's template, detected with a per-host suffix array.

A host's pages are concatenated into one stream of word and markup tokens. Long substrings shared by distinct pages
identify the template. There are two sources of false positives. First, copies of an article also repeat, so only pages
that contain some unique text count as evidence (*witness* pages). Second, articles quote common sentences, so a
repeated block is removed only if most witness pages contain it, or if its *slot* (its position in the markup) holds
almost only repeated blocks, such as rotating ads.

Repetition cannot identify reader comments, or any boilerplate on a single-page host. Markup heuristics cover those
cases. On a page that declares no article, the run of unique blocks in the host's usual content slot is kept.

Large hosts are split into shards, each with its own suffix array. Counts are aggregated per host before they are used
(``shard_totals``), so sharding does not affect the result. Most substrings occur in only one shard, where the local
count is already the host total. Shards therefore exchange short *fingerprints* first, and send a full hash only when
another shard has the same fingerprint (Sanders et al., "Communication Efficient Algorithms for Fundamental Big Data
Problems", 2013).
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    octet_length,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from tarn.llm.arrays import (
    chain,
    count_distinct,
    mix64,
    lengths_to_offsets,
    run_starts,
    sort_hashes,
    explode_indices,
    segment_sums,
)
from tarn.llm.crowded_ids import HotKeys
from tarn.llm.html_blocks import ARTICLE, FURNITURE, UNDECLARED, extract_text_blocks
from tarn.llm.packing import compress, decompress
from tarn.llm.shard_totals import ShardedComputation
from tarn.llm.suffix_array import SubstringOccurrences, RepeatedSubstrings
from tarn.llm.urls import extract_host
from tarn.llm.words import Words, tokenize_on_whitespace, text_chunks, valid_text
from tarn.scratch import checkpoint

_PASSTHROUGH_COLUMNS = (
    "page_id",
    "url",
    "site",
    "shard",
    "shards",
    "draw",
    "size",
    "repeats",
)
_PARSED_SCHEMA = (
    "page_id long, url string, site long, shard long, shards long, draw long, size long, repeats long, "
    "text binary, slots array<int>, roles array<tinyint>, reaches array<int>"
)
_RESULT_SCHEMA = "page_id long, url string, text string, template_blocks long, furniture_blocks long, repeats long"

# Fraction that counts as nearly all of a block's words, a slot's blocks, or the witness pages.
_NEARLY_ALL = 0.8
# A page is a witness if more than this fraction of its words are in non-repeated blocks.
_OWN_SHARE = 0.1
# Per-page overhead added to the HTML size, so that empty pages also count toward the shard size.
_PAGE_BYTES = 200
_MAX_LISTED_HOSTS = 1_000_000
_SHARDS_PER_TASK = 4
# Reserved key for a host's witness page count. It sorts before the substring hashes.
_SAMPLE_PAGES_KEY = np.uint64(0)


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for template detection.

    A template substring must span ``min_tokens`` tokens or a whole block, and occur on at least ``min_pages`` witness
    pages and on more than ``page_share`` of them. Inside a declared article, it must occur on twice ``min_pages`` and
    on nearly all witness pages. If ``trust_markup`` is false, only repetition is used.
    """

    min_tokens: int = 8
    min_pages: int = 2
    page_share: float = 0.5
    trust_markup: bool = True


def extract_main_text(
    pages_df: DataFrame,
    rule: TemplateRule = TemplateRule(),
    shard_bytes: int = 4 * 1024**2,
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the main ``text`` of its ``html``, with blank lines between blocks.

    ``template_blocks`` counts the blocks removed as repeated, and ``furniture_blocks`` the additional blocks removed
    based on markup. Hosts with more than ``shard_bytes`` of HTML are processed in shards of that size, with the same
    result. Null or empty HTML yields empty text, and pages without a host are processed in isolation. Rows with
    identical visible text are all returned but count as one page. Other columns are ignored.
    """
    pages_df = pages_df.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        col("html").cast("string"),
    )
    hot_keys = HotKeys(pages_df, "page_id")
    row_hash = xxhash64(*pages_df.columns)
    host = extract_host(col("url"))
    pages_df = hot_keys.collapse(pages_df).select(
        "page_id",
        "url",
        "repeats",
        when(host.isNull(), row_hash).otherwise(xxhash64(host)).alias("site"),
        shiftrightunsigned(row_hash, 1).alias("draw"),
        (zeroifnull(octet_length("html")) + _PAGE_BYTES).cast("long").alias("size"),
        valid_text("html"),
    )

    # Shard only the largest hosts before the shuffle, to bound the broadcast table. The rest are sharded in their task.
    shard_count = ceil(F.sum("size") / shard_bytes).alias("shards")
    sites_df = checkpoint(
        pages_df.groupBy("site").agg(shard_count).filter("shards > 1")
    )
    total_shards = sites_df.agg(F.sum("shards")).first()[0] or 0
    largest_sites_df = sites_df.filter(
        col("shards") * _MAX_LISTED_HOSTS >= total_shards
    )
    pages_df = pages_df.join(broadcast(largest_sites_df), "site", "left").withColumn(
        "shard", col("draw") % col("shards")
    )
    unsharded_df, sharded_df = (
        pages_df.filter(predicate)
        .select(*_PASSTHROUGH_COLUMNS, "text")
        .mapInArrow(_parse, _PARSED_SCHEMA)
        for predicate in ("shards IS NULL", "shards IS NOT NULL")
    )

    computation = _template_removal(rule, shard_bytes)
    result_df = unsharded_df.groupBy("site").applyInArrow(
        lambda parsed: _extract_unlisted_host(parsed, computation, shard_bytes),
        _RESULT_SCHEMA,
    )
    if total_shards:
        parallelism = min(
            total_shards, pages_df.sparkSession.sparkContext.defaultParallelism
        )
        result_df = result_df.union(
            computation.across_tasks(
                sharded_df,
                max(total_shards // _SHARDS_PER_TASK, parallelism),
                _RESULT_SCHEMA,
            )
        )
    return hot_keys.restore(result_df)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse HTML into compressed visible text, one block per line, so that raw HTML is not shuffled."""
    int_list_type = pa.list_(pa.int32())
    for chunk in text_chunks(batches):
        pages = [extract_text_blocks(page) for page in chunk["text"].to_pylist()]
        texts = ["\n".join(block.text for block in page).encode() for page in pages]
        yield pa.record_batch(
            {
                **{name: chunk[name] for name in _PASSTHROUGH_COLUMNS},
                "text": pa.array(
                    [compress(text) if text else None for text in texts], pa.binary()
                ),
                "slots": pa.array(
                    [[block.slot for block in page] for page in pages], int_list_type
                ),
                "roles": pa.array(
                    [[block.role for block in page] for page in pages],
                    pa.list_(pa.int8()),
                ),
                "reaches": pa.array(
                    [
                        [bound for block in page for bound in block.reach]
                        for page in pages
                    ],
                    int_list_type,
                ),
            }
        )


def _extract_unlisted_host(
    parsed: pa.Table, computation: ShardedComputation, shard_bytes: int
) -> pa.Table:
    """Extract the main text in a single task for a host that was not sharded before the shuffle."""
    shard_counts = np.full(
        len(parsed), -(-pc.sum(parsed["size"]).as_py() // shard_bytes)
    )
    parsed = parsed.drop_columns(["shard", "shards"]).append_column(
        "shards", pa.array(shard_counts)
    )
    return computation.in_one_task(
        parsed.append_column(
            "shard", pa.array(parsed["draw"].to_numpy() % shard_counts)
        )
    )


def _template_removal(rule: TemplateRule, shard_bytes: int) -> ShardedComputation:
    count_steps = (
        _Shard.count_shards,
        _Shard.count_pages,
        _Shard.count_witnesses,
        _Shard.count_slots,
        _Shard.count_votes,
    )
    steps = [
        (_Shard.claim_texts, np.minimum),
        *((step, np.add) for step in count_steps),
    ]
    return ShardedComputation(
        lambda parsed, notes: _Shard(parsed, notes, rule, shard_bytes),
        steps,
        _Shard.main_texts,
    )


class _Shard:
    """The deduplicated pages in one shard of a host. Each step receives the previous step's host-level aggregates."""

    def __init__(
        self, parsed: pa.Table, notes: dict, rule: TemplateRule, shard_bytes: int
    ):
        self._parsed = parsed
        self._notes = notes
        self._rule = rule
        self._shards = parsed["shards"][0].as_py()
        self._shard_bytes = shard_bytes
        visible_texts = [
            text and decompress(text) for text in parsed["text"].to_pylist()
        ]
        digests = (
            hashlib.blake2b(text or b"", digest_size=8).digest()
            for text in visible_texts
        )
        text_hashes = np.frombuffer(b"".join(digests), np.uint64)
        page_hashes = text_hashes
        for name in ("slots", "roles", "reaches"):
            lengths = pc.list_value_length(parsed[name]).to_numpy()
            values = pc.list_flatten(parsed[name]).to_numpy().astype(np.uint64)
            positional_hashes = chain(
                mix64(values), explode_indices(lengths)[1].astype(np.uint64)
            )
            page_hashes = chain(
                page_hashes,
                segment_sums(positional_hashes, lengths_to_offsets(lengths)),
            )
        self._versions, first_rows, self._page_of_row = np.unique(
            page_hashes, return_index=True, return_inverse=True
        )
        pages = parsed.take(first_rows)
        self._text_hashes = text_hashes[first_rows]

        lines = pc.split_pattern(
            pa.array([visible_texts[row] for row in first_rows], pa.string()), "\n"
        )
        self._texts = pc.list_flatten(lines)
        slots, roles, reaches = (
            pc.list_flatten(pages[name]).to_numpy()
            for name in ("slots", "roles", "reaches")
        )
        self._slots = slots
        self._reaches = reaches.reshape(-1, 2)
        self._roles = roles if rule.trust_markup else np.full_like(roles, UNDECLARED)
        self._page_offsets = lengths_to_offsets(
            pc.list_value_length(pages["slots"]).to_numpy()
        )
        self._page_of_block, _ = explode_indices(np.diff(self._page_offsets))

    def claim_texts(self, _: None) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum tie-break key per text hash. Only the page with the host-wide minimum is counted."""
        order = np.lexsort((self._claims, self._text_hashes))
        min_indices = order[run_starts(self._text_hashes[order])]
        return self._text_hashes[min_indices], self._claims[min_indices]

    def count_shards(self, min_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Emit each distinct substring fingerprint once, to count the shards that contain it."""
        self._notes["counted"] = (
            self._claims
            == min_keys[np.unique(self._text_hashes, return_inverse=True)[1]]
        )
        fingerprints, _ = count_distinct(self._fingerprints()[1])
        return fingerprints, np.ones(len(fingerprints), np.int64)

    def count_pages(self, shard_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count the pages containing each substring that may occur in multiple shards."""
        starts, fingerprints = self._fingerprints()
        order, fingerprints = sort_hashes(fingerprints)
        in_other_shards = np.zeros(len(self._stream.tokens), bool)
        in_other_shards[starts[order]] = (shard_counts > 1)[
            np.cumsum(run_starts(fingerprints)) - 1
        ]
        self._notes["may_repeat"] = np.packbits(
            in_other_shards | self._stream.repeats(singles=self._rule.min_pages < 2)
        )
        return self._ask(
            in_other_shards[self._substrings.firsts], self._notes["counted"]
        )

    def count_witnesses(self, page_totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count witness pages, both overall and for each cross-shard substring that occurs on multiple pages."""
        is_requested, page_counts = self._answered(page_totals, self._notes["counted"])
        word_counts = self._blocks.lengths * (self._roles != FURNITURE)
        unshared_word_counts = segment_sums(
            word_counts * ~self._covered(self._substrings.support(page_counts), 2),
            self._page_offsets,
        )
        is_witness = self._notes["counted"] & (
            unshared_word_counts
            > _OWN_SHARE * segment_sums(word_counts, self._page_offsets)
        )
        self._notes["is_witness"] = is_witness
        hashes, witness_counts = self._ask(
            is_requested & (page_counts >= min(self._rule.min_pages, 2)), is_witness
        )
        return np.append(_SAMPLE_PAGES_KEY, hashes), np.append(
            is_witness.sum(), witness_counts
        )

    def count_slots(self, witness_totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count total and repeated blocks per slot across witness pages."""
        _, witness_counts = self._answered(
            witness_totals[1:], self._notes["is_witness"]
        )
        del self._notes["may_repeat"]
        support = self._substrings.support(witness_counts)
        in_article = self._roles == ARTICLE
        majority_threshold = 1 + np.floor(
            int(witness_totals[0])
            * np.maximum(self._rule.page_share, in_article * _NEARLY_ALL)
        )
        is_repeated = self._covered(support, self._rule.min_pages * (1 + in_article))
        self._notes.update(
            repeated=is_repeated,
            on_most=self._covered(support, majority_threshold),
            words=self._blocks.lengths,
        )
        on_witness_page = self._notes["is_witness"][self._page_of_block]
        hashes, key_indices = self._slot_entries(kinds=2)
        return hashes, np.bincount(
            key_indices.ravel(),
            np.append(on_witness_page, on_witness_page & is_repeated),
        ).astype(np.int64)

    def count_votes(self, slot_totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count votes for the main content slot.

        Each page votes for the slot with the most words in a single container. This favors articles over comments,
        which are spread across containers.
        """
        block_counts, repeated_counts = slot_totals[self._slot_entries(kinds=2)[1]]
        is_common = (repeated_counts >= _NEARLY_ALL * block_counts) | self._notes[
            "on_most"
        ]
        self._notes["in_template"] = self._notes["repeated"] & is_common
        word_counts = self._notes["words"] * self._left
        voting_page_offsets = self._page_offsets[:-1][
            self._notes["counted"] & (segment_sums(word_counts, self._page_offsets) > 0)
        ]
        hashes, (key_indices,) = self._slot_entries(kinds=1)
        best_blocks = _best_blocks(
            word_counts, self._slots, self._reaches, self._page_offsets
        )
        return hashes, np.bincount(
            key_indices[best_blocks[voting_page_offsets]], minlength=len(hashes)
        )

    def main_texts(self, votes: np.ndarray) -> pa.Table:
        in_template = self._notes["in_template"]
        is_content = self._left
        offsets = self._page_offsets
        if self._rule.trust_markup:
            (votes,) = votes[self._slot_entries(kinds=1)[1]]
            is_content &= _in_main_run(
                self._notes["words"] * is_content,
                self._slots,
                self._reaches,
                offsets,
                votes,
            )
        content_by_page = pa.ListArray.from_arrays(
            lengths_to_offsets(is_content)[offsets].astype(np.int32),
            self._texts.filter(is_content),
        )
        return pa.table(
            {
                "page_id": self._parsed["page_id"],
                "url": self._parsed["url"],
                "text": pc.binary_join(content_by_page, "\n\n").take(self._page_of_row),
                "template_blocks": segment_sums(in_template, offsets)[
                    self._page_of_row
                ],
                "furniture_blocks": segment_sums(~in_template & ~is_content, offsets)[
                    self._page_of_row
                ],
                "repeats": self._parsed["repeats"],
            }
        )

    @cached_property
    def _claims(self) -> np.ndarray:
        """Tie-break keys that order pages with identical text by their markup-dependent hash, then by shard."""
        return (self._versions >> 29 << 28).view(np.int64) | self._parsed["shard"][
            0
        ].as_py()

    @cached_property
    def _blocks(self) -> Words:
        return tokenize_on_whitespace(self._texts)

    @cached_property
    def _stream(self) -> "_TokenStream":
        return _TokenStream(self._blocks, self._slots, self._rule.min_tokens)

    @cached_property
    def _substrings(self) -> "_Substrings":
        """Candidate substrings, limited to those the suffix array or the fingerprints flagged as repeated."""
        starts = np.flatnonzero(np.unpackbits(self._notes["may_repeat"]).view(bool))
        return _Substrings(self._stream, starts, self._page_of_block)

    @property
    def _left(self) -> np.ndarray:
        return ~self._notes["in_template"] & (self._roles != FURNITURE)

    def _fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Return substring start positions and hash prefixes. Both are empty for a single-shard host.

        The fingerprint space is larger than the host's size in bytes, so collisions are rare.
        """
        starts = np.flatnonzero(self._stream.in_block & (self._shards > 1))
        unused_bits = max(64 - int(self._shards * self._shard_bytes).bit_length(), 0)
        return starts, self._stream.hashes(starts) >> unused_bits << unused_bits

    def _ask(
        self, is_requested: np.ndarray, page_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Record which substrings need host totals, and return their hashes and local counts over ``page_mask``."""
        self._notes["asked"] = np.packbits(is_requested)
        return (
            self._substrings.hashes[is_requested],
            self._substrings.sharing(page_mask)[is_requested],
        )

    def _answered(
        self, totals: np.ndarray, page_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the request mask and each substring's page count: the host total if requested, else the local one."""
        page_counts = self._substrings.sharing(page_mask)
        is_requested = np.unpackbits(
            self._notes.pop("asked"), count=len(page_counts)
        ).view(bool)
        page_counts[is_requested] = totals
        return is_requested, page_counts

    def _covered(self, support: np.ndarray, min_support) -> np.ndarray:
        has_support = support >= np.repeat(
            np.broadcast_to(min_support, len(self._slots)), self._blocks.lengths
        )
        return (
            segment_sums(has_support, self._blocks.offsets)
            >= _NEARLY_ALL * self._blocks.lengths
        )

    def _slot_entries(self, kinds: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a hash key per (slot, count type) pair, and each block's index into those keys for each count type."""
        keys = np.concatenate(
            [
                mix64(self._slots.astype(np.uint64) * kinds + kind)
                for kind in range(kinds)
            ]
        )
        hashes, key_indices = np.unique(keys, return_inverse=True)
        return hashes, key_indices.reshape(kinds, len(self._slots))


class _TokenStream:
    """The concatenated ``tokens`` of text blocks, each token's ``block`` index, and substrings of ``length`` tokens.

    Markup tokens wrap each block's words and pad short blocks so that they can match as a whole. Each block ends with
    a unique sentinel token, so a repeated substring never crosses a block or page boundary.
    """

    def __init__(self, blocks: Words, slots: np.ndarray, length: int):
        prefix_lengths = np.maximum(length - blocks.lengths - 1, 1)
        lengths = prefix_lengths + blocks.lengths + 2
        self.block, positions = explode_indices(lengths)
        remaining = lengths[self.block] - positions
        self.length, self.in_block, self.is_word = (
            length,
            remaining > length,
            (positions >= prefix_lengths[self.block]) & (remaining > 2),
        )
        self.tokens = mix64(slots.astype(np.uint64))[self.block]
        self.tokens[self.is_word] = blocks.hashes
        self.tokens[np.cumsum(lengths) - 1] = np.arange(len(lengths))

    def repeats(self, singles: bool) -> np.ndarray:
        """Return a mask of the tokens at which a ``RepeatedSubstrings`` match starts."""
        is_start = np.zeros(len(self.tokens), bool)
        is_start[RepeatedSubstrings(self.tokens, self.length, singles).positions] = True
        return is_start & self.in_block

    def hashes(self, starts: np.ndarray) -> np.ndarray:
        return reduce(
            chain, (self.tokens[offset:][starts] for offset in range(self.length))
        )


class _Substrings:
    """The distinct substrings at ``starts``, sorted by ``hashes``. ``firsts`` holds one start position for each."""

    def __init__(
        self, stream: _TokenStream, starts: np.ndarray, page_of_block: np.ndarray
    ):
        order, hashes = sort_hashes(stream.hashes(starts))
        is_first = run_starts(hashes)
        self.hashes = hashes[is_first]
        self.firsts = starts[order[is_first]]
        self._occurrences = SubstringOccurrences(
            starts[order], is_first, len(stream.tokens), stream.length
        )
        self._page_of_token = page_of_block[stream.block]
        self._is_word = stream.is_word

    def sharing(self, page_mask: np.ndarray) -> np.ndarray:
        """Count the pages in ``page_mask`` that contain each substring."""
        return self._occurrences.sharing(self._page_of_token, page_mask)

    def support(self, page_counts: np.ndarray) -> np.ndarray:
        """Return, for each word, the maximum page count of any substring that covers it."""
        return self._occurrences.covering(page_counts)[self._is_word]


def _best_blocks(
    words: np.ndarray,
    slots: np.ndarray,
    reaches: np.ndarray,
    page_offsets: np.ndarray,
    *votes: np.ndarray,
) -> np.ndarray:
    """Map each block to its page's top block, ranked by slot ``votes`` (if given), then by its run's word count."""
    page_indices, positions = explode_indices(np.diff(page_offsets))
    run_order = np.lexsort((slots, reaches[:, 1], page_indices))
    run_ids = np.empty_like(run_order)
    run_ids[run_order] = np.cumsum(
        run_starts(page_indices[run_order], reaches[run_order, 1], slots[run_order])
    )
    run_word_counts = np.bincount(run_ids, words)[run_ids]
    return np.lexsort((-positions, run_word_counts, *votes, words > 0, page_indices))[
        page_offsets[page_indices + 1] - 1
    ]


def _in_main_run(
    words: np.ndarray,
    slots: np.ndarray,
    reaches: np.ndarray,
    page_offsets: np.ndarray,
    votes: np.ndarray,
) -> np.ndarray:
    """Return a mask of the blocks within the range spanned by the ``reaches`` of their page's main paragraphs.

    ``words`` holds each block's remaining word count. The main paragraphs are those in the slot with the most
    host-wide ``votes``, so a long comment under a short article is not mistaken for the article.
    """
    page_indices, positions = explode_indices(np.diff(page_offsets))
    is_paragraph = (
        slots == slots[_best_blocks(words, slots, reaches, page_offsets, votes)]
    ) & (words > 0)
    starts = np.diff(page_offsets)
    ends = np.zeros(len(page_offsets), np.int64)
    np.minimum.at(starts, page_indices[is_paragraph], reaches[is_paragraph, 0])
    np.maximum.at(ends, page_indices[is_paragraph], reaches[is_paragraph, 1])
    return (starts[page_indices] <= positions) & (positions < ends[page_indices])
