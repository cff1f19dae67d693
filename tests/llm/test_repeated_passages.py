from __future__ import annotations

import numpy as np
from made_texts import changed, prose, words

from exposure_analytics.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, n_words string, spans int"


def _expected(rows: list[tuple[int, str | None]], window: int) -> dict[int, str]:
    first = {}
    for i, text in rows:
        w = words(text)
        for k in range(len(w) - window + 1):
            key = tuple(w[k:k + window])
            first[key] = min(first.get(key, i), i)
    left = {}
    for i, text in rows:
        w = words(text)
        gone = set()
        for k in range(len(w) - window + 1):
            if first[tuple(w[k:k + window])] < i:
                gone.update(range(k, k + window))
        left[i] = " ".join(x for j, x in enumerate(w) if j not in gone)
    return left


def test_words_left_equal_a_search_of_every_window(spark):
    rng = np.random.default_rng(8)
    shared = [prose(rng, n) for n in (49, 50, 51, 120, 400)]
    texts = [f"{prose(rng, 30)} {s}\n{prose(rng, 40)}" for s in shared for _ in range(5)]
    texts += [changed(rng, shared[4], 4) for _ in range(10)]  # paths that part and meet again
    texts += [shared[4], shared[4] + " end", "start " + shared[4]]
    texts += ["same " * 200, "same " * 70, "a b " * 90, "", " ", None, prose(rng, 20_000)]
    rows = [(int(i), t) for i, t in zip(rng.permutation(len(texts)), texts)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    found = remove_repeated_passages(docs, one_space=True).collect()
    assert {r.doc_id: r.text for r in found} == _expected(rows, 50)
    for r in found:
        assert r.n_words - r.n_removed == len(words(r.text))


def test_text_between_cuts_stays_as_it_is(spark):
    run = " ".join(f"r{i}" for i in range(50))
    rows = [(1, run), (2, f"Keep\n\nthis {run} and  that"), (2, f"Keep\n\nthis {run} and  that"),
            (None, run), (3, " no\tcut "), (4, None)]
    docs = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    found = remove_repeated_passages(docs)
    assert found.columns == ["doc_id", "text", "spans", "n_words", "n_removed"]
    assert sorted((r.doc_id or 0, r.text or "") for r in found.collect()) == [
        (0, run), (1, run), (2, "Keep\n\nthis and  that"), (2, "Keep\n\nthis and  that"),
        (3, " no\tcut "), (4, "")]
    assert remove_repeated_passages(docs.limit(0)).count() == 0
