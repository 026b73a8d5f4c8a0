"""Score texts with an unpruned n-gram language model trained on the corpus.

Texts are hash-partitioned into blocks of a few megabytes. Each block fetches the corpus-wide counts of its own n-grams
(``ngram_exchange``), builds the reachable part of the backoff automaton, and scores its texts with it (``automaton``).
Blocks and shards grow in number with the corpus, not in size, and a frequent n-gram costs one entry per block, so
per-task memory is independent of model size.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tarn.llm.arrays import segment_sums
from tarn.llm.automaton import (
    BackoffAutomaton,
    Ngrams,
    deleted_interpolation_counts,
    tune_interpolation_weights,
    unigram_probabilities,
)
from tarn.llm.crowded_ids import HotKeys
from tarn.llm.ngram_exchange import (
    RESPONSE_SCHEMA,
    REQUEST_SCHEMA,
    answer,
    build_requests,
    corpus_counts,
)

_RESULT_SCHEMA = (
    "doc_id long, held_out boolean, repeats long, "
    "n_tokens long, n_known long, train_tokens long, base_score double, score double"
)
# Per-row overhead, so that empty texts also count toward the block size.
_ROW_BYTES = 16
_BLOCKS_PER_TASK = 6
# Each block sends one row to each shard, so fewer shards amortize the row overhead over more n-grams.
_BLOCKS_PER_SHARD = 4
_CODEC = "zstd"


def score_texts(
    docs: DataFrame, order: int = 3, block_bytes: int = 3 * 1024**2
) -> DataFrame:
    """Score each row's full ``text`` with an n-gram model of the given ``order``, trained on rows not ``held_out``.

    Tokens are the space-separated words, with A-Z lowercased, followed by an end token. Each output row has ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), the corpus-wide ``train_tokens``, and the log10
    probability under add-one smoothed unigrams (``base_score``) and under the full model (``score``).

    Counts and interpolation weights use all training texts; the weights are tuned by leave-one-out estimation over
    texts. A null text is treated as empty and a null ``held_out`` as true. Duplicate rows are counted and scored once
    per occurrence, and other columns are ignored. With no training rows, every token is out of vocabulary and all
    scores are 0. Words are identified by 64-bit hashes.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    held_out = coalesce("held_out", lit(True)).alias("held_out")
    texts = docs.select(
        col("doc_id").cast("long"), held_out, expr("binary(nvl(text, '')) AS text")
    )
    hot_keys = HotKeys(texts, "doc_id")
    texts = hot_keys.collapse(texts)
    row_bytes = octet_length("text") + _ROW_BYTES
    total_bytes = texts.agg(F.sum(row_bytes)).first()[0] or 1

    num_blocks = math.ceil(total_bytes / block_bytes)
    num_cores = min(num_blocks, docs.sparkSession.sparkContext.defaultParallelism)
    num_tasks, num_shards = (
        max(math.ceil(num_blocks / n), num_cores)
        for n in (_BLOCKS_PER_TASK, _BLOCKS_PER_SHARD)
    )
    block_id = pmod(xxhash64("doc_id", "text"), lit(num_blocks)).alias("block")
    compressed = arrow_udf(_compress, "binary")("text").alias("packed")
    blocks = texts.select(
        "doc_id",
        "held_out",
        "repeats",
        block_id,
        octet_length("text").alias("size"),
        compressed,
    )
    blocks = blocks.repartition(num_tasks, "block")
    responses = []
    for ngram_order in range(1, order + 1):
        requests = _build_count_requests(
            blocks, responses, ngram_order, num_shards
        ).repartition(num_tasks, "shard")
        responses.append(
            requests.groupBy("shard")
            .applyInArrow(answer, RESPONSE_SCHEMA)
            .repartition(num_tasks, "block")
        )

    def score_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        ngrams = _ngrams(block, order)
        counts = corpus_counts(ngrams, block_responses)
        train_tokens, vocab_size = block_responses["totals"][0].as_py()
        unigrams = unigram_probabilities(counts[0], train_tokens, vocab_size)
        token_scores = BackoffAutomaton(
            ngrams, counts, unigrams, _get_interpolation_weights(block_responses)
        ).traverse(ngrams.tokens)
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "held_out": block["held_out"],
                "repeats": block["repeats"],
                "n_tokens": np.diff(ngrams.offsets),
                "n_known": segment_sums((counts[0] > 0)[ngrams.tokens], ngrams.offsets),
                "train_tokens": np.full(len(block), train_tokens),
                "base_score": segment_sums(
                    np.log10(unigrams)[ngrams.tokens], ngrams.offsets
                ),
                "score": segment_sums(token_scores, ngrams.offsets),
            }
        )

    totals = (
        responses[0].agg(array(F.sum("shard_total"), F.sum("shard_distinct"))).scalar()
    )
    all_responses = _with_model(responses, totals, _tune(blocks, responses, totals))
    scored = (
        blocks.groupBy("block")
        .cogroup(all_responses.groupBy("block"))
        .applyInArrow(score_block, _RESULT_SCHEMA)
    )
    return hot_keys.restore(scored)


def _compress(texts: pa.Array) -> pa.Array:
    """Compress the texts, which every pass rereads from the shuffle. Saves a third over Spark's default codec."""
    codec = pa.Codec(_CODEC)
    return pa.array(
        [codec.compress(text.as_buffer(), asbytes=True) for text in texts], pa.binary()
    )


def _ngrams(block: pa.Table, order: int) -> Ngrams:
    codec = pa.Codec(_CODEC)
    rows = zip(block["packed"].to_pylist(), block["size"].to_pylist())
    texts = pa.array(
        [codec.decompress(compressed, size, asbytes=True) for compressed, size in rows],
        pa.binary(),
    )
    return Ngrams(
        texts, block["repeats"].to_numpy() * ~block["held_out"].to_numpy(), order
    )


def _build_count_requests(
    blocks: DataFrame, prev_responses: list[DataFrame], order: int, num_shards: int
) -> DataFrame:
    def request_counts(block: pa.Table, responses: pa.Table | None) -> pa.Table:
        return build_requests(
            _ngrams(block, order), responses, block["block"][0].as_py(), num_shards
        )

    if not prev_responses:
        return blocks.groupBy("block").applyInArrow(
            lambda block: request_counts(block, None), REQUEST_SCHEMA
        )
    responses = reduce(DataFrame.union, prev_responses)
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(request_counts, REQUEST_SCHEMA)
    )


def _with_model(
    responses: list[DataFrame], totals: Column, trusts: list[Column]
) -> DataFrame:
    model_columns = {
        "totals": totals,
        "trusts": array(*trusts).cast("array<array<double>>"),
    }
    return reduce(DataFrame.union, responses).withColumns(model_columns)


def _get_interpolation_weights(block_responses: pa.Table) -> np.ndarray:
    return np.array(block_responses["trusts"][0].as_py())


def _tune(
    blocks: DataFrame, responses: list[DataFrame], totals: Column
) -> list[Column]:
    """Return the interpolation weights per context length, as scalar subqueries so they reuse the scoring shuffles."""

    def build_histogram(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        prev_weights = _get_interpolation_weights(block_responses)
        ngrams = _ngrams(block, len(prev_weights) + 2)
        counts = corpus_counts(ngrams, block_responses)
        histogram = deleted_interpolation_counts(
            ngrams, counts, *block_responses["totals"][0].as_py(), prev_weights
        )
        return pa.table(
            {"cell": np.flatnonzero(histogram), "tokens": histogram[histogram > 0]}
        )

    def fit(cells: pa.Array, token_counts: pa.Array) -> pa.Array:
        histogram = np.bincount(
            cells.flatten().to_numpy(), token_counts.flatten().to_numpy()
        )
        return pa.array([tune_interpolation_weights(histogram)], pa.list_(pa.float64()))

    weights = []
    for order in range(2, len(responses) + 1):
        grouped = _with_model(responses[:order], totals, weights).groupBy("block")
        histogram = (
            blocks.groupBy("block")
            .cogroup(grouped)
            .applyInArrow(build_histogram, "cell long, tokens long")
        )
        histogram = histogram.groupBy("cell").agg(F.sum("tokens").alias("tokens"))
        collected = histogram.agg(
            collect_list(struct("cell", "tokens")).alias("tallies")
        )
        weights.append(
            collected.select(
                arrow_udf(fit, "array<double>")("tallies.cell", "tallies.tokens")
            ).scalar()
        )
    return weights
