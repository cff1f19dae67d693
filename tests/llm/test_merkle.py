from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from exposure_analytics.llm.merkle import (build_manifest, folded, leaf_digest, proof_digest)


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _tree(digests):
    """The top digest and each leaf's siblings, level by level."""
    siblings = [[] for _ in digests]
    nodes = [(d, [i]) for i, d in enumerate(digests)]
    while len(nodes) > 1:
        above = []
        for k in range(0, len(nodes), 2):
            pair = nodes[k:k + 2]
            if len(pair) == 2:
                for one, other in (pair, pair[::-1]):
                    for i in one[1]:
                        siblings[i].append(other[0])
            above.append((_hash(*[n[0] for n in pair]), [i for n in pair for i in n[1]]))
        nodes = above
    return nodes[0][0], siblings


def _expected(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append((row[0], _hash(*map(_field, row))))
    names = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    tops = [_tree([d for _, d in sorted(trees[t])]) for t in names]
    root, upper = _tree([top for top, _ in tops])
    proofs = []
    for name, (top, siblings), above in zip(names, tops, upper):
        for (key, digest), own in zip(sorted(trees[name]), siblings):
            proofs.append((key, digest, top, _hash(*own, *above)))
    return root, sorted(proofs)


def _leaves(docs):
    return docs.select(F.col("lang").alias("tree"), F.struct("doc_id").alias("item"),
                       leaf_digest(*[F.col(c) for c in docs.columns]).alias("digest"))


def test_root_and_proofs_equal_a_tree_built_by_hand(spark):
    # trees of 700, 257, 256, 3 and 1 leaves, and repeated rows
    sizes = {"en": 700, "日": 257, "é": 256, None: 3, "": 1}
    rows = [(1000 * k + i, lang, f"text {i}" if i % 5 else None)
            for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [rows[3], rows[3]]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5)
    manifest = build_manifest(_leaves(docs))
    found = manifest.proofs().withColumn("folded", folded(F.col("digest"), F.col("steps"))).select(
        "item.doc_id", "digest", "group_digest", proof_digest(F.col("steps")), "folded").collect()
    root, proofs = _expected(rows)
    assert manifest.root == root and {r.folded for r in found} == {root}
    assert sorted(tuple(r)[:4] for r in found) == proofs


def test_changed_rows_do_not_fold_to_the_root(spark):
    docs = spark.createDataFrame([(i, "en", "a") for i in range(20)],
                                 "doc_id long, lang string, text string")
    manifest = build_manifest(_leaves(docs))
    other = leaf_digest(F.col("item.doc_id"), F.lit("en"), F.lit("b"))
    assert manifest.proofs().where(folded(other, F.col("steps")) == manifest.root).isEmpty()


def test_one_row_and_no_rows(spark):
    one = spark.createDataFrame([(None, None, None)], "doc_id long, lang string, text string")
    digest = _hash("---")
    manifest = build_manifest(_leaves(one))
    assert manifest.root == digest and manifest.proofs().first()["steps"] == []
    manifest = build_manifest(_leaves(one.limit(0)))
    assert manifest.root is None and manifest.proofs().count() == 0
