from __future__ import annotations

import random
import re

from exposure_analytics.llm.periodic_runs import collapse_runs


def _runs(words, shortest, times):
    """Every stretch of words equal to those one period on, by trying all periods."""
    found = {}
    for period in range(1, len(words) // times + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if i > start and length >= max(shortest, times * period):
                found.setdefault((start, length), period)
            i += i == start
    return sorted((s, n, p) for (s, n), p in found.items())


def _collapsed(words, runs):
    repeated = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in repeated)


def _check(spark, texts, **settings):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, runs string")
    found = {r.doc_id: r for r in collapse_runs(docs, **settings).collect()}
    shortest, times = settings.get("shortest", 24), settings.get("times", 3)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = _runs(words, shortest, times)
        assert [tuple(r) for r in found[i].runs] == runs
        assert found[i].text == _collapsed(words, runs)
    return found


def test_runs_equal_those_of_trying_all_periods(spark):
    draw = random.Random(5)
    texts = [" ".join(draw.choice("ab" if i % 2 else "abcd") for _ in range(draw.randrange(90)))
             for i in range(400)]
    for shortest, times in ((4, 2), (6, 3), (24, 3)):
        _check(spark, texts, shortest=shortest, times=times)


def test_odd_texts(spark):
    line = "buy now あ cheap\tand  good\x0b"
    texts = [None, "", " \n", "word", "spam " * 5000, line * 9 + "the end", "x " + line * 2,
             ("one two three " * 4 + "four ") * 6, "a " * 23, "a " * 24,
             " ".join(map(str, range(3000))) + " end" * 40]
    found = _check(spark, texts)
    assert [tuple(r) for r in found[4].runs] == [(0, 5000, 1)] and len(found[7].runs) == 1


def test_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "a " * 30)] * 3, "doc_id long, text string")
    assert [r.text for r in collapse_runs(docs).collect()] == ["a"] * 3
    assert collapse_runs(docs.limit(0)).count() == 0
