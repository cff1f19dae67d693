from __future__ import annotations

import numpy as np
from made_texts import prose

from exposure_analytics.llm.toxicity import (
    fit, score_toxicity, telling_features, train_toxicity)

SCHEMA = "doc_id long, text string, score string"


def _rows(rng, count):
    """Made-up documents; every fifth holds some words that only toxic ones have."""
    rows = []
    for i in range(count):
        text = prose(rng, int(rng.integers(20, 200)))
        if i % 5 == 0:
            text += " " + " ".join(f"vile{rng.integers(12)}" for _ in range(6))
        rows.append((i, text, None))
    return rows


def test_held_out_documents_are_told_apart(spark):
    rows = _rows(np.random.default_rng(6), 1500)
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame(
        [(i, int(i % 5 == 0)) for i, *_ in rows[:1000] if i % 2 == 0] + [(0, None), (None, 1)],
        "doc_id long, toxic int")
    model = train_toxicity(docs.where("doc_id < 1000"), labels)
    found = score_toxicity(docs.where("doc_id >= 1000"), model).collect()
    assert len(found) == 500
    right = [(r.score >= 0.7) == (r.doc_id % 5 == 0) for r in found]
    assert np.mean(right) > 0.97


def test_odd_texts_and_missing_examples(spark):
    texts = [(1, None, "x"), (2, "", "x"), (None, "a b", "x"), (4, "vile " * 100_000, "x")]
    docs = spark.createDataFrame(texts, SCHEMA)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    found = score_toxicity(docs, train_toxicity(docs, none)).collect()
    assert len(found) == 4 and all(0 <= r.score <= 1 for r in found)
    assert found[0].score == found[1].score
    assert score_toxicity(docs.limit(0), train_toxicity(docs.limit(0), none)).count() == 0


def test_toxic_texts_among_the_unlabelled_do_not_count_as_clean():
    # feature 1 marks toxic texts, half of which are among the unlabelled
    toxic = [np.array([1, 2 + i % 3]) for i in range(50)]
    unlabelled = toxic + [np.array([2 + i % 3, 9]) for i in range(150)]
    model = fit(toxic, unlabelled, prior=0.25)
    odds = model.bias + model.weights[1] + model.weights[2]
    assert odds > np.log(0.7 / 0.3)
    assert model.bias + model.weights[2] + model.weights[9] < 0


def test_features_are_chosen_by_how_far_their_shares_differ(spark):
    rng = np.random.default_rng(2)
    sides = {kind: [np.flatnonzero(rng.random(30) < chance).tolist() for _ in range(count)]
             for kind, count, chance in ((True, 40, np.linspace(0, 1, 30)), (False, 90, 0.5))}
    examples = spark.createDataFrame([(k, f) for k, side in sides.items() for f in side],
                                     "toxic boolean, features array<int>")
    a, b = (np.mean([[f in has for f in range(30)] for has in sides[k]], axis=0)
            for k in (True, False))
    apart = np.abs(a - b) / np.sqrt((b * (1 - b) + 1 / 90) * (1 / 40 + 1 / 90))
    found = [r.feature for r in telling_features(examples, 40, 90, 8).collect()]
    assert sorted(found) == sorted(np.argsort(-apart, kind="stable")[:8].tolist())
