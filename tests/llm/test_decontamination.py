import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarn.llm import decontamination, jobs
from tarn.llm.alignment import GAP, MATCH, MISMATCH, align
from tarn.llm.decontamination import LeakRule, drop_contaminated, find_leaks
from tarn.llm.tables import BENCHMARK, DOCUMENTS
from tarn.llm.words import tokenize_and_stem
from tests.datasets import read_rows
from tests.llm.corpus import generate_words, table, text
from tests.support import assert_same_rows

DOCS_SCHEMA = "doc_id long, text string"


def reference_score(item, passage):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for word in item:
        row = [0]
        for j, other in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[j] + (MATCH if word == other else MISMATCH),
                    prev_row[j + 1] - GAP,
                    row[j] - GAP,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=20)
)
@settings(max_examples=150, deadline=None, database=None)
def test_alignment_matches_smith_waterman_reference(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_score(item, passage)
        == reference_score(item, passage[start:end])
    )
    assert not score or score > max(
        reference_score(item, passage[start + 1 : end]),
        reference_score(item, passage[: end - 1]),
    )


def test_finds_all_sample_leaks_without_false_positives(spark, sample_dir):
    items, docs = (
        {
            row[key]: " ".join(row["text"].lower().split())
            for row in read_rows(source, sample_dir)
        }
        for source, key in ((BENCHMARK, "item_id"), (DOCUMENTS, "doc_id"))
    )
    expected = [
        (doc_id, item_id)
        for doc_id in docs
        for item_id in items
        if items[item_id] in docs[doc_id]
    ]
    assert expected
    assert_same_rows(
        jobs.benchmark_decontamination(spark, sample_dir).select("doc_id", "item_id"),
        expected,
    )


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 1000], ids=["one block", "two blocks"]
)
def test_near_duplicate_scores_match_brute_force_alignment(spark, block_bytes):
    items = [
        generate_words("short", 16),
        generate_words("middle", 40),
        generate_words("long", 150),
    ]
    edits = [
        lambda words: words,
        lambda words: [word if i % 5 else "changed" for i, word in enumerate(words)],
        lambda words: [word for i, word in enumerate(words) if i % 6],
        lambda words: [
            token
            for i, word in enumerate(words)
            for token in [word] + ["so", "to"] * (i % 4 == 3)
        ],
        lambda words: words[len(words) // 3 :] + words[: len(words) // 3],
        lambda words: words[: len(words) * 2 // 5],
        lambda words: words[:4] + words[::-1],
    ]
    docs = [
        generate_words((item, k), 30 * k) + edit(item) + generate_words(k, 20)
        for item in items
        for k, edit in enumerate(edits)
    ]
    scores = [
        (n, k, reference_score(item, doc))
        for n, doc in enumerate(docs)
        for k, item in enumerate(items)
    ]
    expected = [
        (n, k, score)
        for n, k, score in scores
        if score >= LeakRule().needed_score(len(items[k]))
    ]
    assert len(expected) == 3 * 5 + 1
    # The 40% excerpt of the middle item scores below the threshold but is flagged as a 16-word verbatim match.
    excerpt_doc_id = len(edits) + 5
    expected.append(
        (excerpt_doc_id, 1, reference_score(items[1], docs[excerpt_doc_id]))
    )

    doc_rows = enumerate(map(" ".join, docs))
    item_rows = enumerate(map(" ".join, items))
    actual = find_leaks(
        table(spark, doc_rows, DOCS_SCHEMA),
        table(spark, item_rows, BENCHMARK.schema),
        block_bytes=block_bytes,
    )
    assert_same_rows(actual.select("doc_id", "item_id", "score"), expected)


def test_flags_verbatim_excerpts_and_complete_short_items_when_rare(spark):
    items = [
        generate_words("a", 59),
        generate_words("b", 120),
        generate_words("c", 5),
        "it is so it is".split(),
    ]
    leaked = [items[0][:26], items[1][30:79], items[1][7:20], items[2]]
    clean = [
        items[1][7:19],
        items[0][:8] + ["so"] + items[0][9:17],
        items[2][:4],
        items[3] * 50,
    ]
    docs = [
        " ".join(generate_words(n, 300) + words + generate_words(-n - 1, 9))
        for n, words in enumerate(leaked + clean)
    ]
    benchmark = table(spark, enumerate(map(" ".join, items)), BENCHMARK.schema)
    actual = find_leaks(table(spark, enumerate(docs), DOCS_SCHEMA), benchmark).drop(
        "similarity", "score"
    )
    assert_same_rows(
        actual, [(0, 0, 300, 326), (1, 1, 300, 349), (2, 1, 300, 313), (3, 2, 300, 305)]
    )


def test_handles_edge_case_rows_and_heavily_duplicated_item(spark):
    item = text("item", 20)
    items = [
        (1, item),
        (1, item),
        (2, None),
        (3, ""),
        (4, "yes it is"),
        (None, text("unnamed", 10)),
    ]
    clean = [(1, None), (2, ""), (3, "yes it is"), (3, "yes it is")]
    leaked = [
        (4, f"{text('long', 100_000)} {item.upper().replace(' ', '; ')}"),
        (5, f"a {item} {item}"),
    ]
    leaked += [(None, text("unnamed", 10)), *[(6, item)] * 300]
    docs = table(
        spark,
        [(*row, 0, "mine") for row in clean + leaked],
        f"{DOCS_SCHEMA}, item_id int, leaked string",
    )
    benchmark = table(spark, items, BENCHMARK.schema)

    expected = [
        (4, 1, 1.0, 40, 100_000, 100_020),
        (5, 1, 1.0, 40, 1, 21),
        (6, 1, 1.0, 40, 0, 20),
    ]
    assert_same_rows(
        find_leaks(docs, benchmark), [*expected, (None, None, 1.0, 20, 0, 10)]
    )
    assert_same_rows(
        drop_contaminated(docs, benchmark), [(*row, 0, "mine") for row in clean]
    )


def test_memory_is_bounded_when_items_and_document_repeat_a_phrase():
    item_texts = [f"{text(n, 40)}{' na' * 20}" for n in range(100)]
    (items,), (docs,) = tokenize_and_stem(pa.array(item_texts)), tokenize_and_stem(
        pa.array(["na " * 30_000 + item_texts[77]])
    )
    seeds = decontamination._select_rare_seeds(
        items, np.zeros(len(items.hashes)), LeakRule()
    )
    tracemalloc.start()
    try:
        leaks = list(decontamination._SeedIndex(items, *seeds, LeakRule()).leaks(docs))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert leaks == [(0, 77, 120, 30_000, 30_060, 60)]
    assert peak_bytes < 50e6


def test_empty_tables(spark):
    rows = [(1, text("item", 20))]
    assert (
        find_leaks(
            table(spark, [], DOCS_SCHEMA), table(spark, rows, BENCHMARK.schema)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            table(spark, rows, DOCS_SCHEMA), table(spark, [], BENCHMARK.schema)
        ).collect()
        == rows
    )
