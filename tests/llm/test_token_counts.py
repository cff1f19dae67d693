from __future__ import annotations

import numpy as np
from tokenizers.models import Unigram

from exposure_analytics.llm.token_counts import MARK, PieceCounter, count_tokens
from made_texts import words


def _vocabulary(rng):
    pieces = {MARK: -2.0}
    for _ in range(60):
        piece = "".join(rng.choice(list("abcd" + MARK), rng.integers(1, 5)))
        pieces[piece] = -float(rng.integers(1, 9))  # whole numbers, so that totals tie
    del pieces[next((p for p in ("a", "b", "c") if p in pieces), MARK)]  # an unknown character
    return list(pieces.items())


def test_counts_equal_an_existing_tokenizer_with_ties_and_unknown_characters():
    rng = np.random.default_rng(2)
    for _ in range(20):
        pieces = _vocabulary(rng)
        counter = PieceCounter(pieces)
        model = Unigram([("<unk>", 0.0), *pieces], 0, False)
        for _ in range(100):
            word = MARK + "".join(rng.choice(list("abcdé"), rng.integers(1, 15)))
            assert counter.count(word) == len(model.tokenize(word)), (pieces, word)


def test_whole_texts_nulls_and_clashing_columns(spark):
    pieces = [(MARK, -1.0), (MARK + "ab", -1.5), ("a", -2.0), ("b", -2.0)]
    texts = ["ab  ab\na", "", None, " \t", "ab " * 100_000, "a" * 5000, "é日本"]
    docs = spark.createDataFrame(list(enumerate(texts)), "row int, text string").selectExpr(
        "*", "'x' as n_tokens")
    counter = PieceCounter(pieces)
    found = {r.row: r.n_tokens for r in count_tokens(docs, pieces).collect()}
    assert found == {i: sum(counter.count(MARK + w) for w in words(t))
                     for i, t in enumerate(texts)}
    assert found[0] == 4 and found[4] == 100_000
    assert count_tokens(docs.limit(0), pieces).count() == 0
