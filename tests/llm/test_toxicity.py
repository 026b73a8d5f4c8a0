"""Tests for the toxicity classifier. All insults and group names are fictional."""

import random

import numpy as np
import pytest

from tarn.llm import jobs
from tarn.llm.factorization import FactorizationMachine, SparseRows
from tarn.llm.tables import LABELS
from tarn.llm.toxicity import drop_toxic, train_toxicity_model, score_toxicity
from tests.llm.corpus import generate_words, table, text

DOCS = "doc_id long, text string"
LABELLED = "doc_id long, toxic int"


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = (
        jobs.toxicity(spark, data_dir)
        .filter("held_out")
        .join(LABELS.read(spark, data_dir), "doc_id")
        .collect()
    )
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives / sum(row.toxic for row in rows) > 0.9
    # Some garbled documents are labelled toxic even though they no longer contain any insults.
    assert np.mean([row.predicted for row in rows if row.toxic and row.quality]) > 0.95
    assert true_positives / sum(row.predicted for row in rows) > 0.95


def test_learns_pairwise_interactions_where_linear_model_fails(spark):
    """Each slur is toxic with one group and harmless with the other, so no single word predicts the label."""
    rng, docs, labels = random.Random(0), [], []
    for doc_id in range(800):
        slur, group = rng.randrange(2), rng.randrange(2)
        words = [
            *generate_words(doc_id, 4),
            ["grok", "snib"][slur],
            ["elves", "orcs"][group],
        ]
        docs.append((doc_id, " ".join(rng.sample(words, len(words)))))
        labels.append((doc_id, int(slur == group)))

    def compute_accuracy(rank):
        model = train_toxicity_model(
            table(spark, docs, DOCS), table(spark, labels[:600], LABELLED), rank=rank
        )
        predictions = (
            score_toxicity(table(spark, docs[600:], DOCS), model)
            .select("doc_id", "predicted")
            .collect()
        )
        return len(set(predictions) & set(labels)) / 200

    assert compute_accuracy(rank=4) > 0.95
    assert compute_accuracy(rank=0) < 0.7


def test_learns_rare_word_interactions_among_common_words(spark):
    """Each slur or group occurs in 5% of documents regardless of label. Most toxic documents contain an insult."""
    rng = random.Random(0)
    common_words = generate_words("common", 300)
    docs = []
    labels = []
    has_toxic_pair = []
    for doc_id in range(5000):
        bucket, (slur, group) = (
            doc_id % 100 // 2,
            [("grok", "elves"), ("snib", "orcs")][doc_id % 2],
        )
        injected = {0: [slur, group], 1: [slur], 2: [slur], 3: [slur], 4: [slur]}.get(
            bucket, [group] * (bucket < 9)
        )
        words = rng.sample(common_words, 80) + injected + ["blarg"] * (bucket > 40)
        docs.append((doc_id, " ".join(rng.sample(words, len(words)))))
        labels.append((doc_id, int(bucket == 0 or bucket > 40)))
        has_toxic_pair.append(bucket == 0)

    model = train_toxicity_model(
        table(spark, docs, DOCS), table(spark, labels[:4000], LABELLED)
    )
    predictions = (
        score_toxicity(table(spark, docs[4000:], DOCS), model)
        .select("doc_id", "predicted")
        .collect()
    )
    assert (
        np.mean(
            [predicted for doc_id, predicted in predictions if has_toxic_pair[doc_id]]
        )
        > 0.9
    )
    assert len(set(predictions) & set(labels)) > 990


def test_very_rare_term_still_contributes_to_score(spark):
    vocab = generate_words("common", 200)
    docs = [
        (
            n,
            " ".join(random.Random(n).sample(vocab, 20))
            + " snib" * (n in (1, 3, 5, 7)),
        )
        for n in range(400)
    ]
    model = train_toxicity_model(
        table(spark, docs, DOCS),
        table(spark, [(n, n % 2) for n in range(400)], LABELLED),
        rank=0,
    )
    rare, unseen = score_toxicity(
        table(spark, [(1, "snib"), (2, "wug")], DOCS), model
    ).collect()
    assert rare.score > unseen.score


def test_scores_and_gradients_match_reference_formula():
    rng = np.random.default_rng(0)
    parameters = [rng.normal(size=shape) for shape in (1, 4, (2, 4))]
    model = FactorizationMachine(*parameters)
    rows = SparseRows(np.array([0, 2, 3]), np.array([1, 0.5, 0.25]), np.array([0, 3]))
    x = np.array([1, 0, 0.5, 0.25])

    def logit():
        return (
            model.bias[0]
            + model.weights @ x
            + x @ np.triu(model.factors.T @ model.factors, 1) @ x
        )

    assert model.probabilities(rows)[0] == pytest.approx(1 / (1 + np.exp(-logit())))
    for parameter, gradient in zip(
        parameters, model.gradients(rows, np.zeros(1), np.ones(1))
    ):
        for index in np.ndindex(parameter.shape):
            base_loss = np.logaddexp(0, logit())
            parameter[index] += 1e-7
            assert (np.logaddexp(0, logit()) - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_training_and_scoring_handle_edge_cases(spark):
    docs = [(n, text(n, 20) + " grok" * (n % 4 == 0)) for n in range(120)] + [
        (0, None),
        (None, "grok"),
        (200, None),
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(120)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (200, 0),
        (999, 1),
    ]
    model = train_toxicity_model(
        table(spark, docs, DOCS), table(spark, labels, LABELLED), examples_per_class=50
    )

    texts = [
        None,
        "",
        text("long", 100_000),
        text("long", 100_000) + " GROK!",
        "grok",
        "grok",
    ]
    input_df = table(
        spark,
        [(None, content, "mine", 1) for content in texts],
        f"{DOCS}, score string, toxic int",
    )
    predictions = score_toxicity(input_df, model).select("score", "predicted").collect()
    assert [row.predicted for row in predictions] == [0, 0, 0, 1, 1, 1]
    assert 0 < predictions[0].score == predictions[1].score
    assert drop_toxic(input_df, model).collect() == input_df.collect()[:3]
    assert score_toxicity(table(spark, [], DOCS), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_keeps_all_documents_when_training_data_lacks_a_class(spark, labels):
    docs_df = table(spark, [(1, "grok"), (2, None)], DOCS)
    assert (
        drop_toxic(
            docs_df, train_toxicity_model(docs_df, table(spark, labels, LABELLED))
        ).count()
        == 2
    )
