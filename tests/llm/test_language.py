from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tarn.llm import jobs, language
from tarn.llm.language import identify_language, filter_known_languages, learn_profiles
from tarn.llm.tables import DOCUMENTS
from tests.llm.corpus import table, text

# Syllables for two synthetic languages.
NORTH = "sk øy rn gj ål th".split()
SOUTH = "ia ño qu ez ad lu".split()
SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [(n, text(n, 60, NORTH), "north") for n in range(40)] + [
        (n, text(n, 60, SOUTH), "south") for n in range(5)
    ]
    rows += [(None, None, "north"), (1, "12 + 3", "digits"), (2, "Привет", None)]
    return learn_profiles(table(spark, rows, SCHEMA), size=300, texts_per_language=10)


def test_held_out_accuracy(spark, sample_dir):
    rows = (
        jobs.language_id(spark, sample_dir)
        .join(DOCUMENTS.read(spark, sample_dir), "doc_id")
        .collect()
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert 0.2 < len(is_correct) / len(rows) < 0.3
    assert sum(is_correct) / len(is_correct) > 0.98
    assert all(0 <= row.score <= 1 for row in rows)


@pytest.mark.parametrize("window", [100, 4])
def test_counts_ngrams_of_padded_words(monkeypatch, window):
    monkeypatch.setattr(language, "_WINDOW_CHARACTERS", window)
    padded_words = [f" {word} " for word in ("año", "a", "banana", "año")]
    expected_counts = Counter(
        word[start : start + n]
        for word in padded_words
        for n in (1, 2, 3)
        for start in range(len(word) - n + 1)
    )
    del expected_counts[" "]
    _, counts = language._ngram_counts(pa.array(["AÑO, a 7 «banana»año"]))
    assert sorted(counts) == sorted(expected_counts.values())


def test_score_is_based_on_out_of_place_distance(spark, profiles):
    content = text("mixed", 40, SOUTH + ["x"])
    counts = dict(
        zip(
            *(values.tolist() for values in language._ngram_counts(pa.array([content])))
        )
    )
    top_ngrams = sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:50]
    profile_ranks = {
        ngram: rank
        for rank, ngram in enumerate(profiles.ranked_grams["south"].tolist())
    }
    distance = sum(
        abs(profile_ranks[ngram] - rank) if ngram in profile_ranks else 300
        for rank, ngram in enumerate(top_ngrams)
    )
    prediction = identify_language(
        table(spark, [(content,)], "text string"), profiles, text_profile_size=50
    ).first()
    assert (prediction.lang_pred, prediction.score) == (
        "south",
        pytest.approx(1 - distance / (50 * 300)),
    )


def test_handles_edge_case_rows(spark, profiles):
    assert list(profiles.ranked_grams) == ["north", "south"]
    long_text = f"{text(1, 2_000, NORTH)} {text(2, 150_000, SOUTH)}"
    texts = [
        None,
        "",
        " 12 … ✓ ́",
        "Привет",
        text(3, 9, NORTH).upper(),
        long_text,
        long_text,
    ]
    docs_df = table(
        spark,
        [(None, content, "mine", "kept") for content in texts],
        f"{SCHEMA}, score string",
    )
    predictions = (
        identify_language(docs_df, profiles).select("lang_pred", "score").collect()
    )
    assert predictions[:4] == [("und", 0), ("und", 0), ("und", 0), ("north", 0)]
    assert [row.lang_pred for row in predictions[4:]] == ["north", "south", "south"]
    assert filter_known_languages(docs_df, profiles).collect() == docs_df.collect()[4:]

    # Deliberately corrupt the text with an invalid UTF-8 byte.
    invalid_utf8_df = spark.range(1).select(
        lit(b"\xff " + text(4, 9, SOUTH).encode()).cast("string").alias("text")
    )
    assert identify_language(invalid_utf8_df, profiles).select("lang_pred").first() == (
        "south",
    )


@pytest.mark.parametrize("doc_id", [None, 0])
def test_language_is_sampled_when_all_rows_share_one_id(spark, doc_id):
    rows = [(doc_id, text(n, 5, NORTH), "north") for n in range(1000)]
    assert list(
        learn_profiles(table(spark, rows, SCHEMA), texts_per_language=20).ranked_grams
    ) == ["north"]


def test_handles_empty_input_and_empty_profiles(spark, profiles):
    empty_df = table(spark, [], SCHEMA)
    assert identify_language(empty_df, profiles).collect() == []
    docs_df = table(spark, [(1, "word", None), (2, "42", None)], SCHEMA)
    empty_profiles = learn_profiles(empty_df)
    assert identify_language(docs_df, empty_profiles).first()[-2:] == ("und", 0)
    assert filter_known_languages(docs_df, empty_profiles).collect() == [
        (1, "word", None)
    ]
