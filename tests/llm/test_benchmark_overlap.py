from __future__ import annotations

import numpy as np
from made_texts import changed, prose

from exposure_analytics.llm.benchmark_overlap import edit_distances, find_benchmark_items


def _edited(rng, text: str, edits: int) -> str:
    """Delete, insert or replace ``edits`` words."""
    found = text.split(" ")
    for kind in rng.integers(0, 3, edits):
        i = int(rng.integers(len(found)))
        found[i:i + (kind != 1)] = [] if kind == 0 else [f"new{rng.integers(1 << 30)}"]
    return " ".join(found)


def test_edited_items_are_found_and_clean_documents_left_alone(spark):
    rng = np.random.default_rng(12)
    items = {i: prose(rng, int(n)) for i, n in enumerate(rng.integers(12, 60, 60))}
    rows, planted = [], set()
    for i, item in items.items():
        for edits in (0, 1, len(item.split()) // 10):
            doc = len(rows)
            inside = _edited(rng, item, edits)
            rows.append((doc, f"{prose(rng, 50)}\n{inside.upper()} {prose(rng, 80)}", i))
            planted.add((doc, i))
    clean = [(1000 + i, prose(rng, 300), None) for i in range(200)]
    odd = [(2000, None, 1), (2001, "", 1), (None, items[0], 1), rows[0]]
    docs = spark.createDataFrame(rows + clean + odd, "doc_id long, text string, item_id long")
    made = list(items.items()) + [(500, None), (501, ""), (502, "too short"), (None, items[1]),
                                  (0, items[0])]
    found = find_benchmark_items(docs, spark.createDataFrame(made, "item_id long, text string"))
    rows = found.collect()
    pairs = {(r.doc_id, r.item_id) for r in rows}
    assert len(pairs) == len(rows)
    assert not pairs - planted
    assert len(pairs & planted) >= 0.98 * len(planted)
    assert {p for p in planted if p[0] % 3 == 0} <= pairs  # word for word
    assert find_benchmark_items(docs, docs.limit(0).select("item_id", "text")).count() == 0


def test_long_items_are_found_at_the_full_allowed_distance(spark):
    rng = np.random.default_rng(31)
    items = [(i, prose(rng, n)) for i, n in enumerate([50, 100, 200, 400, 800] * 40)]
    docs = [(i, f"{prose(rng, 20)} {changed(rng, text, len(text.split()) // 5)} {prose(rng, 20)}")
            for i, text in items]
    found = find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                 spark.createDataFrame(items, "item_id long, text string"))
    pairs = {(r.doc_id, r.item_id) for r in found.collect()}
    assert pairs <= {(i, i) for i, _ in items}
    assert len(pairs) >= 0.98 * len(items)


def test_items_of_a_few_words_match_word_for_word(spark):
    items = [(1, "Who wrote Emma"), (2, "entropy"), (3, "name the largest moon of Saturn now"),
             (4, " "), (5, "who wrote emma")]
    docs = [(1, "a quiz: who  WROTE emma ? and who wrote emma"), (2, "Entropy"),
            (3, "name the largest moon of Jupiter now"), (4, "who wrote"), (5, "Emma who wrote"),
            (6, "so name the largest moon of Saturn now entropy grows entropy")]
    found = find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                 spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, 2, 3, 0), (1, 5, 2, 3, 0), (2, 2, 0, 1, 0), (6, 2, 8, 1, 0), (6, 3, 1, 7, 0)]


def test_documents_shorter_than_the_item_are_compared_whole(spark):
    rng = np.random.default_rng(8)
    items = [(i, prose(rng, n)) for i, n in enumerate([8, 10, 20, 40, 59, 300] * 5)]
    docs, near = [], {}
    for i, text in items:
        found = text.split()
        most = len(found) // 5
        for left_out in (1, most, most + 1):
            gone = set(rng.choice(len(found), left_out, replace=False).tolist())
            docs.append((len(docs), " ".join(w for k, w in enumerate(found) if k not in gone)))
            if left_out <= most:
                near[docs[-1][0], i] = (0, len(found) - left_out, left_out)
    found = find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                 spark.createDataFrame(items, "item_id long, text string"))
    found = {(r.doc_id, r.item_id): (r.start, r.words, r.edits) for r in found.collect()}
    assert found.items() <= near.items()
    assert len(found) >= 0.98 * len(near)


def test_edit_distances():
    def plain(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    rng = np.random.default_rng(0)
    for _ in range(50):
        a, b = (rng.integers(0, 4, (5, rng.integers(0, 12))) for _ in range(2))
        assert edit_distances(a, b).tolist() == [plain(*x) for x in zip(a.tolist(), b.tolist())]
