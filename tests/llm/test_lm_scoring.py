import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tarn.llm import jobs, lm_scoring
from tarn.llm.automaton import (
    BackoffAutomaton,
    Ngrams,
    deleted_interpolation_counts,
    tune_interpolation_weights,
    unigram_probabilities,
)
from tarn.llm.lm_scoring import score_texts
from tarn.llm.tables import DOCUMENTS
from tests.datasets import read_rows
from tests.llm.corpus import reference_tokenize, table
from tests.support import assert_same_rows

SCHEMA = "doc_id long, held_out boolean, text string"
END_TOKEN = None


def reference_scores(rows, order, weights):
    """Yield expected score rows by evaluating the interpolated n-gram formula per token in pure Python."""
    tokenized_docs = [
        (END_TOKEN, *reference_tokenize(content), END_TOKEN) for _, _, content in rows
    ]
    ngram_counts = Counter()
    history_counts = Counter()
    for tokens, (_, held_out, _) in zip(tokenized_docs, rows):
        for end in range(1, len(tokens) if held_out is False else 0):
            for start in range(max(end - order + 1, 0), end + 1):
                ngram_counts[tokens[start : end + 1]] += 1
                history_counts[tokens[start:end]] += 1
    total_tokens = history_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)

    for tokens, (doc_id, held_out, _) in zip(tokenized_docs, rows):
        base_score = score = 0.0
        for end in range(1, len(tokens)):
            prob = (ngram_counts[tokens[end : end + 1]] + 1) / (
                total_tokens + vocab_size + 1
            )
            base_score += math.log10(prob)
            for start in reversed(range(max(end - order + 1, 0), end)):
                if history_count := history_counts[tokens[start:end]]:
                    weight = weights[end - start - 1][history_count.bit_length()]
                    prob = (
                        weight * ngram_counts[tokens[start : end + 1]] / history_count
                        + (1 - weight) * prob
                    )
            score += math.log10(prob)
        in_vocab_count = sum(ngram_counts[token,] > 0 for token in tokens[1:])
        yield doc_id, held_out is not False, len(
            tokens
        ) - 1, in_vocab_count, total_tokens, base_score, score


def reference_interpolation_weights(rows, order):
    """Estimate weights by deleted interpolation, predicting each training text's tokens from the other texts' counts."""
    tokenized_docs = [
        (END_TOKEN, *reference_tokenize(content), END_TOKEN)
        for _, held_out, content in rows
        if held_out is False
    ]
    ngrams_by_doc = [
        [tokens[max(end - order + 1, 0) : end + 1] for end in range(1, len(tokens))]
        for tokens in tokenized_docs
    ]
    doc_ngram_counts = [
        Counter(ngram[start:] for ngram in doc_ngrams for start in range(len(ngram)))
        for doc_ngrams in ngrams_by_doc
    ]
    doc_history_counts = [
        Counter(ngram[:-1] for ngram in doc_counts.elements())
        for doc_counts in doc_ngram_counts
    ]
    ngram_counts = sum(doc_ngram_counts, Counter())
    history_counts = sum(doc_history_counts, Counter())
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)
    weights = np.full((order - 1, 64), 0.5)

    occurrences = [
        (ngram, doc_idx)
        for doc_idx, doc_ngrams in enumerate(ngrams_by_doc)
        for ngram in doc_ngrams
    ]
    for length in range(1, order + 1):
        other_ngram_counts = np.array(
            [
                ngram_counts[ngram[-length:]]
                - doc_ngram_counts[doc_idx][ngram[-length:]]
                for ngram, doc_idx in occurrences
            ]
        )
        other_history_counts = np.array(
            [
                history_counts[ngram[-length:-1]]
                - doc_history_counts[doc_idx][ngram[-length:-1]]
                for ngram, doc_idx in occurrences
            ]
        )
        if length == 1:
            probs = (other_ngram_counts + 1) / (other_history_counts + vocab_size + 1)
            continue
        has_history = (other_history_counts > 0) & [
            len(ngram) >= length for ngram, _ in occurrences
        ]
        order_weights = weights[length - 2]
        buckets = np.frexp(other_history_counts[has_history])[1]
        relative_freqs = (
            other_ngram_counts[has_history] / other_history_counts[has_history]
        )
        for _ in range(25):
            posteriors = (
                order_weights[buckets]
                * relative_freqs
                / (
                    order_weights[buckets] * relative_freqs
                    + (1 - order_weights[buckets]) * probs[has_history]
                )
            )
            for bucket in range(1, 64):
                order_weights[bucket] = (
                    posteriors[buckets == bucket].sum() + 10 * order_weights[bucket - 1]
                ) / ((buckets == bucket).sum() + 10)
        np.clip(order_weights, 0.01, 0.99, out=order_weights)
        probs[has_history] = (
            order_weights[buckets] * relative_freqs
            + (1 - order_weights[buckets]) * probs[has_history]
        )
    return weights


def patch_interpolation_weights(monkeypatch, weights):
    monkeypatch.setattr(
        lm_scoring,
        "_tune",
        lambda *_: [lit(order_weights) for order_weights in weights.tolist()],
    )


def generate_markov_text(seed, n_words):
    """Generate synthetic text in which each word usually depends on the previous word."""
    rng, word_ids = random.Random(seed), [seed % 40]
    for _ in range(n_words - 1):
        word_ids.append(
            (3 * word_ids[-1] + rng.randrange(2)) % 40
            if rng.random() < 0.9
            else rng.randrange(400)
        )
    return " ".join(f"w{word_id}" for word_id in word_ids)


def test_sample_counts_and_base_scores_match_reference(spark, sample_dir):
    docs = read_rows(DOCUMENTS, sample_dir)
    rows = [
        (row["doc_id"], zlib.crc32(str(row["doc_id"]).encode()) % 7 == 2, row["text"])
        for row in docs
    ]
    actual = jobs.lm_scoring(spark, sample_dir).collect()
    assert_same_rows(
        [row[:6] for row in actual],
        [row[:6] for row in reference_scores(rows, 1, None)],
    )
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(1, 20_000), (3, 1 << 20), (3, 4_000), (5, 8_000)]
)
def test_scores_match_reference_regardless_of_block_size(
    spark, monkeypatch, order, block_bytes
):
    weights = np.random.default_rng(0).uniform(0.1, 0.9, (order - 1, 64))
    patch_interpolation_weights(monkeypatch, weights)
    rows = [(n, n % 5 == 0, generate_markov_text(n, 1 + n)) for n in range(60)] + [
        (60, False, generate_markov_text(60, 12_000))
    ]
    rows += [
        (61, False, None),
        (62, True, ""),
        (63, None, "W1 w3\tÉ é"),
        (None, False, "É w1"),
        rows[7],
        rows[7],
    ]
    docs_df = table(spark, [(*row, "mine") for row in rows], f"{SCHEMA}, block string")
    assert_same_rows(
        score_texts(docs_df, order, block_bytes),
        list(reference_scores(rows, order, weights)),
    )


def test_weights_are_tuned_on_all_training_texts_with_global_counts(spark):
    rows = [(n, n % 5 == 0, generate_markov_text(n, 20 + n)) for n in range(60)] + [
        (60, False, None)
    ]
    actual = sorted(score_texts(table(spark, rows, SCHEMA), block_bytes=3000).collect())
    expected = [
        row[-1]
        for row in reference_scores(rows, 3, reference_interpolation_weights(rows, 3))
    ]
    assert [row.score for row in actual] == pytest.approx(expected, rel=1e-3)


def test_duplicate_rows_are_all_counted_but_deduplicated_for_tuning(spark, monkeypatch):
    weights = np.full((2, 64), 0.5)
    patch_interpolation_weights(monkeypatch, weights)
    rows = [(n, n % 5 == 0, generate_markov_text(n, 30)) for n in range(20)] + [
        (None, True, "w1 w3 w9")
    ] * 5
    rows += [(None, False, "w1 w3 w9")] * 3000
    assert_same_rows(
        score_texts(table(spark, rows, SCHEMA), block_bytes=1000),
        list(reference_scores(rows, 3, weights)),
    )
    ngrams = Ngrams(pa.array(["w1 w3 w9", "w9 w3 w1"]), np.array([3000, 1]), 2)
    assert (
        deleted_interpolation_counts(
            ngrams, [level.counts for level in ngrams.levels], 4 * 3001, 4, weights
        ).sum()
        == 2 * 4
    )


def test_conditional_probabilities_sum_to_one():
    training_texts = [generate_markov_text(n, 30) for n in range(20)]
    next_words = [
        *sorted({word for content in training_texts for word in content.split()}),
        "unknown",
        "",
    ]
    for history in ("", "w1", "w1 w3", "unknown w3", "w3 unknown", training_texts[0]):
        texts = training_texts + [f"{history} {word}" for word in next_words]
        ngrams = Ngrams(pa.array(texts), np.arange(len(texts)) < 20, 3)
        counts = [level.counts for level in ngrams.levels]
        unigrams = unigram_probabilities(
            counts[0], counts[0].sum(), np.count_nonzero(counts[0])
        )
        totals = (counts[0].sum(), np.count_nonzero(counts[0]))
        weights = []
        for order_ngrams in (
            Ngrams(pa.array(texts), np.arange(len(texts)) < 20, 2),
            ngrams,
        ):
            weights.append(
                tune_interpolation_weights(
                    deleted_interpolation_counts(order_ngrams, counts, *totals, weights)
                )
            )
        scores = BackoffAutomaton(ngrams, counts, unigrams, np.array(weights)).traverse(
            ngrams.tokens
        )
        assert (
            10 ** scores[ngrams.offsets[20:-1] + len(history.split())]
        ).sum() == pytest.approx(1)


def test_held_out_text_scores_much_higher_than_shuffled_text(spark):
    words = generate_markov_text(999, 200).split()
    rows = [(n, False, generate_markov_text(n, 100)) for n in range(80)]
    rows += [
        (-1, True, " ".join(words)),
        (-2, True, " ".join(random.Random(0).sample(words, 200))),
    ]
    shuffled, original = sorted(
        score_texts(table(spark, rows, SCHEMA)).filter("held_out").collect()
    )
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < original.base_score < 1.5 * original.score


def test_handles_empty_input_and_empty_training_set(spark):
    assert score_texts(table(spark, [], SCHEMA)).collect() == []
    assert score_texts(table(spark, [(1, True, "a b")], SCHEMA)).collect() == [
        (1, True, 3, 0, 0, 0.0, 0.0)
    ]
