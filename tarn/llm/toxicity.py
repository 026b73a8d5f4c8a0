"""Toxicity scoring with a factorization machine over hashed terms.

A text's terms are its distinct words and word stems, each with a weight and latent factors. *Cues*, terms that are
individually associated with a label, get dedicated features so that harmless words cannot collide with insults. All
other terms are hashed into a fixed number of buckets. Cues, and terms in pairs associated with toxicity, have value 1
regardless of text length. The remaining *context* features are L2-normalized.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, log, when, xxhash64

from tarn.llm.arrays import (
    HashIndex,
    as_binary,
    to_byte_buffer,
    count_distinct,
    deduplicate_per_owner,
    lengths_to_offsets,
)
from tarn.llm.factorization import FactorizationMachine, SparseRows, fit_machine
from tarn.llm.term_pairs import select_pair_features
from tarn.llm.words import tokenize_and_stem, text_chunks, chunked_text_udf, valid_text
from tarn.scratch import spill, working_folder

THRESHOLD = 0.5

_STEM_BYTES = (5,)
# G-test critical value for p = 0.0001.
_MIN_G_STATISTIC = 15.1
_HASH_BUCKETS = 1 << 20


class TermFeatures:
    """Maps terms to feature indices: the hash ``buckets`` first, followed by the ``cues``."""

    def __init__(self, cues: np.ndarray, buckets: int = _HASH_BUCKETS):
        self.width = buckets + len(cues)
        self._buckets = buckets
        self._cues = HashIndex(np.sort(cues))
        self.is_context = np.arange(self.width) < buckets

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct feature indices as a flat array with per-text offsets."""
        text_ids, terms = _extract_terms(texts)
        cue_ids = self._cues.find(terms)
        features = np.where(
            cue_ids >= 0,
            self._buckets + cue_ids,
            (terms % np.uint64(self._buckets)).view(np.int64),
        )
        pairs, _ = count_distinct(text_ids << 32 | features)
        return pairs.astype(np.int32), lengths_to_offsets(
            np.bincount(pairs >> 32, minlength=len(texts))
        )

    def rows(self, features: np.ndarray, offsets: np.ndarray) -> SparseRows:
        is_context = self.is_context[features]
        num_unscaled = np.diff(np.searchsorted(np.flatnonzero(~is_context), offsets))
        context_scale = (
            np.maximum(np.diff(offsets) - num_unscaled, 1).astype(np.float32) ** -0.5
        )
        return SparseRows(
            features,
            np.where(is_context, np.repeat(context_scale, np.diff(offsets)), 1),
            offsets,
        )


@dataclass(frozen=True)
class ToxicityModel:
    features: TermFeatures
    machine: FactorizationMachine

    def score(self) -> Column:
        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.machine.probabilities(
                    self.features.rows(*self.features.find(texts))
                )
            )

        return chunked_text_udf(predict_proba, "double")(valid_text())


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, examples_per_class: int = 25_000, rank: int = 4
) -> ToxicityModel:
    """Train a model on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    The model is fitted on a deterministic sample of at most ``examples_per_class`` full texts per class, reweighted to
    the true class distribution. Other label values, null labels and labels without a document are ignored, and a
    document with both labels counts as toxic. If either class has no examples, the model gives every text the same
    score below 0.5. A ``rank`` of 0 gives a purely additive model.
    """
    with working_folder(docs.sparkSession, "toxicity") as folder:
        valid_labels = labels.filter(col("toxic").cast("int").isin(0, 1)).join(
            docs.select("doc_id"), "doc_id", "semi"
        )
        valid_labels = spill(
            valid_labels.groupBy("doc_id").agg(
                F.max(col("toxic").cast("int")).alias("toxic")
            ),
            folder,
        )
        class_sizes = np.array(
            valid_labels.agg(
                *(count_if(col("toxic") == label) for label in (0, 1))
            ).first()
        )
        if not class_sizes.all():
            return _constant_model(odds=0.5 / (class_sizes[0] + 1))

        sample_sizes = np.minimum(class_sizes, examples_per_class)
        examples = spill(
            _sample_training_examples(docs, valid_labels, examples_per_class), folder
        )
        counts = examples.mapInArrow(_count_terms, "term long, texts long, toxic long")
        counts = counts.groupBy("term").agg(
            F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
        )
        features = TermFeatures(_cues(counts.filter("texts > 1"), sample_sizes))
        encode = chunked_text_udf(
            lambda texts: as_binary(*features.find(texts)), "binary"
        )
        table = (
            examples.select("doc_id", "toxic", encode("text").alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )

    data, offsets = to_byte_buffer(table["features"])
    encoded = (data.view(np.int32), offsets // 4)
    toxic = table["toxic"].to_numpy()
    rows = features.rows(*encoded)
    sample_weights = (class_sizes / sample_sizes)[toxic]
    cue_rows = rows.only(~features.is_context[rows.features])
    prior = _log_count_ratios(cue_rows, toxic, features.width)

    # Select pairs that separate the cue-only model's false negatives from its true negatives.
    predicted_clean = (
        fit_machine(cue_rows, toxic, sample_weights, prior, rank=0).probabilities(
            cue_rows
        )
        < THRESHOLD
    )
    false_negatives, true_negatives = (
        np.flatnonzero(predicted_clean & (toxic == label)) for label in (1, 0)
    )
    features.is_context[
        select_pair_features(rows, false_negatives, true_negatives, _MIN_G_STATISTIC)
    ] = False
    return ToxicityModel(
        features,
        fit_machine(features.rows(*encoded), toxic, sample_weights, prior, rank),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is toxic, and ``predicted``, 1 if the score is >= 0.5.

    Existing columns with those names are replaced. Null and empty texts are scored as texts with no terms. Rows are
    scored independently, so duplicates are preserved.
    """
    return docs.withColumn("score", model.score()).withColumn(
        "predicted", (col("score") >= THRESHOLD).cast("int")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose text scores below ``threshold``, unchanged."""
    return docs.filter(model.score() < threshold)


def _constant_model(odds: float) -> ToxicityModel:
    features = TermFeatures(np.empty(0, np.uint64), buckets=1)
    return ToxicityModel(
        features, FactorizationMachine(np.log([odds]), np.zeros(1), np.empty((0, 1)))
    )


def _log_count_ratios(
    rows: SparseRows, toxic: np.ndarray, num_features: int
) -> np.ndarray:
    """Return the smoothed log ratio of each term's frequency in toxic texts to its frequency in clean texts.

    Insults tend to co-occur, so minimizing the loss alone would give weights too small for a single insult to matter.
    """
    entry_labels = np.repeat(toxic, np.diff(rows.offsets))
    class_rates = []
    for label in (0, 1):
        doc_freq = np.bincount(
            rows.features[entry_labels == label], minlength=num_features
        )
        class_rates.append(doc_freq / np.count_nonzero(toxic == label) + 1 / len(toxic))
    return np.log(class_rates[1] / class_rates[0])


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, examples_per_class: int
) -> DataFrame:
    """Sample up to ``examples_per_class`` labelled texts from each class.

    The label sample is bounded, so it is broadcast and only the sampled texts are shuffled.
    """
    clean, toxic = (
        labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(examples_per_class)
        for label in (0, 1)
    )
    return (
        docs.select("doc_id", valid_text())
        .join(broadcast(clean.union(toxic)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
    )


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and stem, skipping stems that equal their word."""
    words, *stems = tokenize_and_stem(texts, _STEM_BYTES)
    text_ids = words.owners
    truncated_masks = [stem.hashes != words.hashes for stem in stems]
    return (
        np.concatenate([text_ids, *(text_ids[mask] for mask in truncated_masks)]),
        np.concatenate(
            [
                words.hashes,
                *(stem.hashes[mask] for stem, mask in zip(stems, truncated_masks)),
            ]
        ),
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency per batch, over all texts and over toxic texts."""
    for batch in batches:
        all_terms, toxic_terms = [], []
        for chunk in text_chunks([batch]):
            text_ids, terms = deduplicate_per_owner(*_extract_terms(chunk["text"]))
            all_terms.append(terms)
            toxic_terms.append(terms[chunk["toxic"].to_numpy()[text_ids] == 1])
        terms, doc_freq = count_distinct(np.concatenate(all_terms))
        toxic_freq = np.bincount(
            HashIndex(terms).find(np.concatenate(toxic_terms)), minlength=len(terms)
        )
        yield pa.record_batch(
            {"term": terms.view(np.int64), "texts": doc_freq, "toxic": toxic_freq}
        )


def _cues(counts: DataFrame, class_sizes: np.ndarray) -> np.ndarray:
    """Return the terms for which a G-test rejects independence from the label."""
    doc_freq = col("texts")
    toxic_freq = col("toxic")
    total = int(class_sizes.sum())
    g_stat = lit(0.0)
    for class_freq, class_size in zip(
        (doc_freq - toxic_freq, toxic_freq), class_sizes.tolist()
    ):
        for observed, margin in (
            (class_freq, doc_freq),
            (class_size - class_freq, total - doc_freq),
        ):
            g_stat += when(
                observed > 0, 2 * observed * log(observed / margin * total / class_size)
            ).otherwise(0)
    return (
        counts.filter(g_stat >= _MIN_G_STATISTIC)
        .select("term")
        .toArrow()["term"]
        .to_numpy()
        .view(np.uint64)
    )
