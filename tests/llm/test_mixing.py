from __future__ import annotations

import pytest
from made_texts import words

from exposure_analytics.llm.mixing import mix_sources, mixing_targets


def _shared_out(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Share by weight, fix what is above its limit, and share the rest again."""
    targets, fixed = [0.0] * len(sizes), set()
    while len(fixed) < len(sizes):
        left = total - sum(targets[i] for i in fixed)
        open_ = [i for i in range(len(sizes)) if i not in fixed]
        for i in open_:
            targets[i] = left * weights[i] / sum(weights[j] for j in open_)
        over = [i for i in open_ if targets[i] > most * sizes[i]]
        if not over:
            break
        for i in over:
            targets[i] = most * sizes[i]
        fixed.update(over)
    return targets


@pytest.mark.parametrize("sizes", [[100, 1000, 5000, 10], [7], [5, 5, 5, 900, 1, 1, 60, 3], [0, 4]])
def test_targets_equal_repeated_sharing(spark, sizes):
    names = ["B", "a", "é", "日", "𝒳", "𝒴", "𝒵"][:len(sizes) - 1] + [None]
    rows = spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long")
    found = {r.source: r.target for r in mixing_targets(rows, (5, 2, 1), 1.5, 2.0).collect()}
    weights = [(5, 2, 1)[i % 3] for i in range(len(sizes))]
    expected = _shared_out(sizes, weights, 1.5 * sum(sizes), 2.0)
    assert [found[n] for n in names] == pytest.approx(expected)


def test_words_taken_meet_the_targets_and_reruns_agree(spark):
    rows = [(i, "w " * (i % 40), f"s{i % 4}" if i % 9 else None, "x") for i in range(4000)]
    rows += [(5000, None, "s1", "x"), (5001, "", "empty", "x"), (None, "a b", "s2", "x"), rows[5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    found = mix_sources(docs).collect()
    assert len(found) == len(rows)
    taken, target = {}, {}
    for r in found:
        assert r.size == len(words(r.text)) and r.taken == r.copies * r.size <= 2 * r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    for source, t in target.items():
        assert taken[source] == pytest.approx(t, rel=0.01, abs=40)
    again = mix_sources(docs.repartition(7)).collect()
    assert sorted(map(repr, found)) == sorted(map(repr, again))
    assert mix_sources(docs.limit(0)).count() == 0


def test_columns_that_the_mix_uses_itself_come_back(spark):
    docs = spark.createDataFrame([(1, "a b", "s", "x", "y", "z")],
                                 "doc_id long, text string, source string, whole string, cut string, _draw string")
    assert tuple(mix_sources(docs).first())[:6] == tuple(docs.first())
