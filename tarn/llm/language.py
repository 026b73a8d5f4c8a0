"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile ranks the most frequent character n-grams of a text or language. The out-of-place distance between a text and
a language is the sum of the absolute rank differences over the n-grams in the text's profile.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    create_map,
    desc,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from tarn.llm.arrays import (
    GOLDEN_RATIO_64,
    HashIndex,
    merge_counts,
    count_distinct,
    lengths_to_offsets,
    explode_indices,
    segment_sums,
)
from tarn.llm.words import normalize_texts, text_chunks, chunked_text_udf, valid_text

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_LETTER = r"\pL"
_MAX_NGRAM_LENGTH = 3
# Very long texts are processed in windows to bound the size of intermediate arrays.
_WINDOW_CHARACTERS = 1 << 19
_GRAM_BITS = np.uint64(32)
_GRAM_MASK = np.uint64((1 << 32) - 1)


@dataclass(frozen=True)
class LanguageProfiles:
    """Hashed n-grams per language, most frequent first. A missing n-gram incurs a distance penalty of ``size``."""

    ranked_grams: dict[str, np.ndarray]
    size: int


def learn_profiles(
    labeled_docs: DataFrame, size: int = 3000, texts_per_language: int = 10_000
) -> LanguageProfiles:
    """Learn a profile of ``size`` n-grams for each ``lang`` from its ``text``.

    Languages with more than ``texts_per_language`` rows are deterministically downsampled to about that many full
    texts. Sampling hashes both ``doc_id`` and text, so ids may be null or duplicated. Rows with no language or no
    letters are ignored. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` distinct labels, which bounds the size of
    the profiles sent to every task.
    """
    labeled_docs = labeled_docs.filter(col("lang").isNotNull())
    row_counts = dict(
        labeled_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not row_counts:
        return LanguageProfiles({}, size)

    lang_row_count = create_map(
        *(lit(value) for entry in row_counts.items() for value in entry)
    )[col("lang")]
    sample = labeled_docs.filter(
        pmod(xxhash64("doc_id", "text"), lang_row_count) < texts_per_language
    )
    frequency_window = Window.partitionBy("lang").orderBy(desc("count"), "gram")
    ranked = (
        sample.select("lang", valid_text())
        .mapInArrow(_count_by_language, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") <= size)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("rank", "gram")))["gram"])
    )
    return LanguageProfiles(
        {lang: np.array(grams, np.uint64) for lang, grams in sorted(ranked.collect())},
        size,
    )


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, text_profile_size: int = 400
) -> DataFrame:
    """Add or replace the columns ``lang_pred`` (the language nearest to the full ``text``) and ``score``.

    The score is 1 - distance / maximum possible distance. Texts that are null or contain no letters get ``und`` and 0,
    as do all texts if ``profiles`` is empty. Frequency ties are broken by n-gram hash and distance ties by language
    name. Rows are classified independently, so duplicates are preserved.
    """
    prediction = _nearest_language(profiles, text_profile_size)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_known_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.3,
    text_profile_size: int = 400,
) -> DataFrame:
    """Return the rows, unchanged, whose text matches a learned language with a score of at least ``min_score``.

    If ``profiles`` is empty there is nothing to compare against, so only texts with no letters are dropped.
    """
    if not profiles.ranked_grams:
        return docs.filter(col("text").rlike(_LETTER))
    prediction = _nearest_language(profiles, text_profile_size)
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _nearest_language(profiles: LanguageProfiles, text_profile_size: int) -> Column:
    if not profiles.ranked_grams:
        return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    labels = pa.array(list(profiles.ranked_grams))
    vocabulary = np.unique(np.concatenate(list(profiles.ranked_grams.values())))
    index = HashIndex(vocabulary << _GRAM_BITS)
    gram_ids_by_lang = [
        np.searchsorted(vocabulary, grams) for grams in profiles.ranked_grams.values()
    ]
    penalty = profiles.size
    top_k = min(text_profile_size, profiles.size)

    def predict_language(texts: pa.Array) -> pa.Array:
        grams, ranks, offsets = _text_profiles(texts, top_k)
        gram_ids = index.find(grams << _GRAM_BITS)
        distances = np.empty((len(labels), len(texts)))
        for lang_index, lang_gram_ids in enumerate(gram_ids_by_lang):
            lang_ranks = np.full(len(vocabulary) + 1, 2 * penalty, np.int32)
            lang_ranks[lang_gram_ids] = np.arange(len(lang_gram_ids))
            distances[lang_index] = segment_sums(
                np.minimum(np.abs(lang_ranks[gram_ids] - ranks), penalty), offsets
            )
        scores = 1 - distances.min(axis=0) / np.maximum(np.diff(offsets) * penalty, 1)
        has_letter = _has_letter(texts)
        languages = pc.if_else(
            has_letter, labels.take(distances.argmin(axis=0)), UNDETERMINED
        )
        return pa.StructArray.from_arrays(
            [languages, pc.if_else(has_letter, scores, 0.0)], ["lang_pred", "score"]
        )

    return chunked_text_udf(predict_language, "lang_pred string, score double")(
        valid_text()
    )


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, _LETTER).fill_null(False)


def _ngram_counts(
    texts: pa.Array, by_text: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams of space-padded words. Each key packs the text index (high bits) and a 32-bit n-gram hash."""
    padded = [f" {text or ''} " for text in normalize_texts(texts).to_pylist()]
    chars = np.frombuffer(
        ("".join(padded) + " " * _MAX_NGRAM_LENGTH).encode("utf-32-le"), np.uint32
    )
    text_ids = np.repeat(
        np.arange(len(padded), dtype=np.uint16) * by_text,
        [len(text) for text in padded],
    )
    starts = range(0, len(text_ids), _WINDOW_CHARACTERS)
    return merge_counts(
        [
            count_distinct(_ngrams(chars[i:], text_ids[i : i + _WINDOW_CHARACTERS]))
            for i in starts
        ]
    )


def _ngrams(chars: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return the keys of the n-grams that start within the first ``len(text_ids)`` code points of ``chars``."""
    count = len(text_ids)
    chars = chars[: count + _MAX_NGRAM_LENGTH]
    is_letter = ((chars >= ord("a")) & (chars <= ord("z"))) | (chars > 127)
    chars = np.where(is_letter, chars, ord(" ")).astype(np.uint64)
    text_ids = text_ids.astype(np.uint64) << _GRAM_BITS

    hashes = chars[:count] * GOLDEN_RATIO_64
    keys = [(text_ids | hashes >> _GRAM_BITS)[is_letter[:count]]]
    within_word = is_letter[:count] | is_letter[1 : count + 1]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        hashes = (hashes + chars[offset : count + offset]) * GOLDEN_RATIO_64
        keys.append((text_ids | hashes >> _GRAM_BITS)[within_word])
        within_word &= is_letter[offset : count + offset]
    return np.concatenate(keys)


def _text_profiles(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ``size`` most frequent n-grams of each text, their ranks, and per-text offsets into both arrays."""
    keys, counts = _ngram_counts(texts)
    text_ids = keys >> _GRAM_BITS
    grams = keys & _GRAM_MASK
    # Sort once on a packed (text, count descending, hash) key. A chunk's row count times its max count fits in 32 bits.
    max_count = np.uint64(counts.max(initial=0))
    sorted_keys = np.sort(
        (text_ids * (max_count + np.uint64(1)) + max_count - counts.view(np.uint64))
        << _GRAM_BITS
        | grams
    )
    lengths = np.bincount(text_ids.view(np.int64), minlength=len(texts))
    _, ranks = explode_indices(lengths)
    return (
        sorted_keys[ranks < size] & _GRAM_MASK,
        ranks[ranks < size],
        lengths_to_offsets(np.minimum(lengths, size)),
    )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        has_letter = _has_letter(batch["text"])
        for lang in batch["lang"].filter(has_letter).unique():
            rows = batch.filter(pc.and_(has_letter, pc.equal(batch["lang"], lang)))
            grams, counts = merge_counts(
                [
                    _ngram_counts(chunk["text"], by_text=False)
                    for chunk in text_chunks([rows])
                ]
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(grams)),
                    "gram": grams.view(np.int64),
                    "count": counts,
                }
            )
