from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from made_texts import changed, prose, words

from exposure_analytics.llm.components import connected_components
from exposure_analytics.llm.near_duplicates import near_duplicate_groups
from exposure_analytics.llm.storage import Stages

SCHEMA = "doc_id long, text string, kept string, value int"


def _expected(texts: dict[int, str], percent: int) -> dict[int, tuple[int, int]]:
    """doc_id to (set size, component), by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        w = words(text, lower=True)
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    group = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_equal_those_of_all_pairs(spark, percent):
    rng = np.random.default_rng(5)
    passage = prose(rng, 60)
    texts = [prose(rng, n) for n in (3, 5, 6, 30, 80, 200, 900)]
    for n, places in ((80, 1), (80, 2), (300, 3), (300, 5), (300, 8)):
        start = prose(rng, n)
        texts += [start, *(changed(rng, start, places) for _ in range(12))]
    texts += [passage + " " + prose(rng, 40) for _ in range(30)]  # they only quote the same
    texts += ["", " \n", "One two", "one TWO", "one", "É a b c d e", "é a b c d e"]
    texts += texts[:3] + [prose(rng, 30_000)]
    by_id = {int(i): t for i, t in zip(rng.permutation(len(texts)), texts)}
    by_id[1000] = None
    # columns whose names clash with the result's
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in by_id.items()], SCHEMA)
    found = {r.doc_id: (r.n_shingles, r.component_id)
             for r in near_duplicate_groups(docs, percent=percent).collect()}
    assert found == _expected(by_id, percent)


def test_repeated_rows_missing_ids_and_no_rows(spark):
    text = "a b c d e f g"
    rows = [(7, text, None, 1), (7, text, None, 1), (None, text, None, 1), (3, text, None, None)]
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in found) == [
        (-1, -1, True), (3, 3, True), (7, 3, False), (7, 3, False)]
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_chains_circles_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(3, 2), (2, 1), (1, 3), (5, 5), (None, 4)]
    links += [(900, i) for i in range(901, 950)] + [(949, 800)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"),
                                 Stages(spark, "test")).collect()
    expected = {i: 100 for i in range(101, 161)} | {2: 1, 3: 1}
    expected |= {i: 800 for i in range(900, 950)}
    assert {r.node: r.component for r in found} == expected


def test_components_grow_with_later_links(spark):
    stages = Stages(spark, "test")
    first = [(1, 2), (5, 6), (6, 7), (20, 21)]
    later = [(7, 2), (21, 22), (30, 31), (6, 5)]
    known = connected_components(spark.createDataFrame(first, "a long, b long"), stages)
    found = connected_components(spark.createDataFrame(later, "a long, b long"), stages, known)
    assert sorted(map(tuple, found.collect())) == [
        (2, 1), (5, 1), (6, 1), (7, 1), (21, 20), (22, 20), (31, 30)]
    same = connected_components(spark.createDataFrame(first, "a long, b long"), stages, found)
    assert sorted(map(tuple, same.collect())) == sorted(map(tuple, found.collect()))
