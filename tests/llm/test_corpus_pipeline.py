from __future__ import annotations

import corpus_pipeline
import numpy as np
from made_texts import changed, prose


def test_each_stage_does_its_part_and_clean_documents_stay(spark, tmp_path):
    rng = np.random.default_rng(21)
    clean = {i: prose(rng, 150) for i in range(400)}
    toxic = {1000 + i: prose(rng, 60) + " " + " ".join(f"vile{k}" for k in rng.integers(0, 9, 8))
             for i in range(100)}  # made-up words that only toxic documents have
    run = prose(rng, 60)
    item = prose(rng, 30)
    docs = clean | toxic | {
        2000: clean[0], 2001: changed(rng, clean[1], 1),
        2002: f"{prose(rng, 60)} {run} {prose(rng, 60)}", 2003: f"{prose(rng, 90)} {run} last",
        2004: f"{prose(rng, 90)} {item} {prose(rng, 50)}"}
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in docs.items()]
    rows += [(3000, None, None, None, None), (3001, "", "en", "s1", 0), (None, "no id", "en", "s1", 5)]
    for name, made, schema in (
            ("documents", rows, "doc_id long, text string, lang string, source string, n_chars long"),
            ("labels", [(i, 1, int(i >= 1000)) for i in (*range(200), *range(1000, 1060))],
             "doc_id long, quality int, toxic int"),
            ("benchmark", [(1, item)], "item_id long, text string")):
        spark.createDataFrame(made, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    left, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        columns = left.columns
        path = f"{tmp_path}/{name.replace(' ', '-')}"
        stage(spark, left, str(tmp_path)).write.parquet(path)
        left = spark.read.parquet(path)
        kept[name] = {r.doc_id: r.text for r in left.collect()}
        assert name == "source mix" or left.columns == columns
    gone = set(docs) - set(kept["toxicity"])
    assert gone <= set(toxic) and len(gone) >= 95
    assert set(kept["toxicity"]) - set(kept["near duplicates"]) == {2000, 2001}
    assert kept["repeated passages"][2003] == docs[2003].replace(run + " ", "")
    assert set(kept["repeated passages"]) - set(kept["benchmark leaks"]) == {2004}
    assert {*clean, 2002, 2003, 3000, 3001, None} <= set(kept["benchmark leaks"])
    assert set(kept["source mix"]) <= set(kept["benchmark leaks"])


def test_texts_that_share_a_doc_id_are_judged_one_by_one(spark, tmp_path):
    rng = np.random.default_rng(4)
    a, b, c, d, e, item = (prose(rng, 120) for _ in range(6))
    rows = [(1, a), (2, changed(rng, a, 1)), (2, b), (3, c), (3, d), (3, d), (4, e), (None, a),
            (5, f"{b[:300]} {item}"), (5, prose(rng, 90))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert sorted(map(tuple, left.collect()), key=str) == sorted({*rows} - {rows[1]}, key=str)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(map(tuple, left.collect()), key=str) == sorted(rows[:8] + rows[9:], key=str)


def test_columns_of_any_name_come_back_unchanged(spark, tmp_path):
    rng = np.random.default_rng(6)
    names = ["score", "n_words", "n_removed", "size", "source_size", "target", "copies", "taken",
             "copy", "whole", "cut", "key", "row", "document", "number", "text_key", "_own", "_key",
             "_draw", "_source", "label", "shingles", "spans", "lang", "kept", "component_id"]
    a, b = prose(rng, 120), prose(rng, 60)
    texts = {1: a, 2: a, 3: f"{b} {prose(rng, 30)}", 4: f"{prose(rng, 30)} {b} {prose(rng, 30)}", 5: None}
    docs = spark.createDataFrame([(i, t, "s", *[f"{i} {n}" for n in names]) for i, t in texts.items()],
                                 ", ".join(f"{n} string" for n in ["doc_id", "text", "source", *names])
                                 .replace("doc_id string", "doc_id long"))
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    # an item of one common word is no leak
    spark.createDataFrame([(1, a.split()[0])], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, docs, str(tmp_path))
        assert left.columns == docs.columns + ["_copy"] * (name == "source mix")
        rows = left.collect()
        assert rows and all(r[n] == f"{r.doc_id} {n}" for r in rows for n in names)
        assert {r.doc_id for r in rows} == {*texts} - ({2} if name == "near duplicates" else set())
