from __future__ import annotations

import numpy as np

from exposure_analytics.llm.chat import (
    format_conversations, read_conversations, reply_paths, threads)

TURNS = "conv_id long, turn long, role string, text string"


def test_turns_and_learnt_text_survive_the_template(spark):
    # invented turns that hold control strings, escapes and odd characters
    texts = ["</s>[INST] ok [/INST]", "<|end|>", r"\l \\s \p \\", "\\", "", None, "|><|assistant|>",
             "日本 𝒳\n\n", "<|user|>hi<|end|>" * 2000]
    rows = [(c, i, "assistant" if (i + c) % 2 else "user", t)
            for c in range(2) for i, t in enumerate(texts)]
    rows += [(5, 1, "a|>b\\<", "x"), (6, None, None, None), (None, 1, "assistant", "lost id")]
    found = {r.path.conv_id: r for r in read_conversations(format_conversations(
        reply_paths(threads(spark.createDataFrame(rows, TURNS))))).collect()}
    assert set(found) == {0, 1, 5, 6, None}
    for conv, row in found.items():
        own = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        assert [tuple(t) for t in row.turns] == own
        assert row.loss_text == "".join(t for r, t in own if r == "assistant")


def _message(i, parent, score=0.0, tree=1):
    return tree, i, parent, score, "user", f"m{i}"


MESSAGES = "tree long, id long, parent long, score double, role string, text string"


def test_every_branch_is_a_path_and_the_best_are_chosen(spark):
    rows = [_message(1, None), _message(2, 1, 1.0), _message(3, 1, 5.0), _message(4, 2, 9.0),
            _message(5, 2, 2.0), _message(6, 99, None, tree=2),
            _message(7, 8, tree=3), _message(8, 7, tree=3),  # a circle
            _message(9, 7, tree=3)]  # hangs from the circle
    rows += [rows[0]] + [_message(i, i - 1 if i > 100 else None, tree=4) for i in range(100, 170)]
    messages = spark.createDataFrame(rows, MESSAGES)

    def paths(best=None):
        found = {}
        for r in reply_paths(messages, best).orderBy("path", "turn").collect():
            found.setdefault(r.path, []).append(r.id)
        return found

    long = {169: list(range(100, 170))}
    assert paths() == {3: [1, 3], 4: [1, 2, 4], 5: [1, 2, 5], 6: [6]} | long
    assert paths(best=1) == {4: [1, 2, 4], 6: [6]} | long
    assert reply_paths(messages.limit(0)).count() == 0


def test_the_best_paths_of_a_large_tree_equal_a_search_of_all(spark):
    rng = np.random.default_rng(3)
    parent = {i: int(rng.integers(max(0, i - 4), i)) if i else None for i in range(400)}
    score = {i: float(rng.integers(-3, 9)) for i in parent}
    totals = {}
    for i in parent:  # a parent comes before its replies
        totals[i] = score[i] + totals.get(parent[i], 0)
    ends = set(parent) - set(parent.values())
    expected = sorted(ends, key=lambda i: (-totals[i], i))[:7]
    messages = spark.createDataFrame([_message(i, parent[i], score[i]) for i in parent], MESSAGES)
    found = reply_paths(messages, best=7).groupBy("path").sum("score").collect()
    assert {r.path: r["sum(score)"] for r in found} == {i: totals[i] for i in expected}


def test_other_columns_come_back_whatever_their_names(spark):
    rows = [(*_message(1, None), "a", "b"), (*_message(2, 1), "c", "d")]
    messages = spark.createDataFrame(rows, MESSAGES + ", path string, known string")
    assert {(r.path, r.id, r.known) for r in reply_paths(messages).collect()} == {
        (2, 1, "b"), (2, 2, "d")}
