from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from made_texts import words

from exposure_analytics.llm.language_model import (_mapped, _token_blocks, score_texts,
                                                   train_language_model)

END = object()


def _discounts(counts):
    n = Counter(counts)
    ratio = n[1] / (n[1] + 2 * n[2]) if n[1] else 0.5
    return [0] + [min(max(i - (i + 1) * ratio * n[i + 1] / n[i], 0.05), i - 0.05) if n[i] else i / 2
                  for i in (1, 2, 3)]


class Bigrams:
    """The model's formula over dictionaries."""

    def __init__(self, texts):
        self.pairs = Counter()
        for text in texts:
            tokens = [END, *words(text, lower=True), END]
            self.pairs.update(zip(tokens, tokens[1:]))
        self.follows = Counter(b for _, b in self.pairs)
        self.tokens = Counter()
        for (_, b), n in self.pairs.items():
            self.tokens[b] += n
        self.high = _discounts(self.pairs.values())
        self.low = _discounts(self.follows.values())

    def chance(self, a, b):
        total = sum(self.follows.values())
        left = sum(self.low[min(n, 3)] for n in self.follows.values()) / total
        n = self.follows[b]
        lower = (n - self.low[min(n, 3)]) / total + left / (len(self.tokens) + 1)
        after = [n for (x, _), n in self.pairs.items() if x == a]
        if not after:
            return lower
        n = self.pairs[a, b]
        given = sum(self.high[min(x, 3)] for x in after)
        return (n - self.high[min(n, 3)] + given * lower) / sum(after)


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(4)
    rows = [" ".join(f"w{min(i, 40)}" for i in rng.zipf(1.4, n)) for n in rng.integers(0, 60, 80)]
    return [*rows, None, "", "W1 w2\tW3"]


@pytest.fixture(scope="module")
def model(spark, texts):
    return train_language_model(spark.createDataFrame([(t,) for t in texts], "text string"))


def test_scores_equal_the_formula_over_dictionaries(spark, texts, model):
    plain = Bigrams(texts)
    assert (model.tokens, model.words) == (sum(plain.tokens.values()), len(plain.tokens))
    asked = [*texts, "never seen", "w1 never w2 w2 w2"]
    docs = spark.createDataFrame(list(enumerate(asked)), "score int, text string")
    docs = docs.withColumnRenamed("score", "doc_id").selectExpr("*", "'x' as score", "1 as row")
    found = score_texts(docs, model).collect()
    assert len(found) == len(asked)
    for r in found:
        tokens = [END, *words(r.text, lower=True), END]
        assert r.n_tokens == len(tokens) - 1
        assert r.n_known == sum(t in plain.tokens for t in tokens[1:])
        assert r.score == pytest.approx(sum(
            math.log10(plain.chance(a, b)) for a, b in zip(tokens, tokens[1:])))
        assert r.base_score == pytest.approx(sum(math.log10(
            (plain.tokens[t] + 1) / (model.tokens + model.words + 1)) for t in tokens[1:]))


def test_chances_after_any_word_sum_to_one(texts, model):
    known = sorted({w for t in texts for w in words(t, lower=True)})
    for before in ("w1", "w40", "neverseen"):
        total = 0.0
        for word in (*known, "unknown"):
            tokens, _ = next(_token_blocks(pa.array([f"{before} {word}"])))
            total += 10 ** model.log10(tokens)[1][1]
        tokens, _ = next(_token_blocks(pa.array([before])))
        assert total + 10 ** model.log10(tokens)[1][1] == pytest.approx(1)


def test_without_training_text(spark):
    docs = spark.createDataFrame([("a b",), (None,)], "text string")
    found = score_texts(docs, train_language_model(docs.limit(0))).collect()
    assert all(math.isfinite(r.score) and r.n_known == 0 for r in found)


def test_a_range_is_opened_once_for_all_blocks(model, texts):
    tokens, _ = next(_token_blocks(pa.array(texts)))
    first = model.log10(tokens)
    opened = _mapped.cache_info().misses
    again = model.log10(tokens)
    assert opened and _mapped.cache_info().misses == opened
    assert all((a == b).all() for a, b in zip(first, again))
