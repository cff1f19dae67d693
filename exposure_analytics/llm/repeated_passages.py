"""Removal of long passages that an earlier document already holds.

The texts form a de Bruijn graph over words.  Each window of ``window`` words
is anchored at the least of its ``K``-word edges, so equal windows have equal
anchors wherever they stand.  Neighbouring windows with one anchor are one
path, known by the hash of its words: twenty times fewer rows than windows.
Joins on the anchors compact the graph.  Where all documents continue alike
(one path per anchor), whole paths are shared or not; where they branch, the
first document of each path is read again at its source position and its
windows are compared one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import Stages
from .words import Words, _powers, mix, sequence_keys, word_blocks

K = 8
_FACTOR = 0xD1342543DE82EF95
_PLACE_BITS = np.uint64(28)


def _span_keys(key: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the words ``start`` to ``end`` for many spans at once."""
    sums = np.zeros(len(key) + 1, np.uint64)
    np.cumsum(key * _powers(_FACTOR, len(key)), out=sums[1:])
    inverse = _powers(pow(_FACTOR, -1, 1 << 64), len(key) + 1)
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    done = 1
    least = values
    while done * 2 <= width:
        least = np.minimum(least[:-done], least[done:])
        done *= 2
    rest = width - done
    return np.minimum(least[:len(least) - rest], least[rest:]) if rest else least


def _paths(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """row, first window, number of windows, anchor and content hash of each
    path in a block.  Positions count from the start of the block."""
    count = len(words.key)
    if count < window:
        return (np.zeros(0, np.int64),) * 5
    edges = sequence_keys(words.key, K)
    places = np.arange(len(edges), dtype=np.uint64)
    anchor = _least((edges >> _PLACE_BITS << _PLACE_BITS)
                    | (places & np.uint64((1 << 28) - 1)), window - K + 1)
    row = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    whole = np.flatnonzero(row[:count - window + 1] == row[window - 1:])
    if not len(whole):
        return (np.zeros(0, np.int64),) * 5
    new = np.ones(len(whole), bool)
    new[1:] = (anchor[whole[1:]] != anchor[whole[:-1]]) | (row[whole[1:]] != row[whole[:-1]])
    first = np.flatnonzero(new)
    windows = np.diff(np.append(first, len(whole)))
    start = whole[first]
    at = (anchor[start] & np.uint64((1 << 28) - 1)).astype(np.int64)
    content = _span_keys(words.key, start, start + windows + window - 1)
    return row[start], start, windows, edges[at].view(np.int64), content.view(np.int64)


def passage_paths(docs: DataFrame, window: int) -> DataFrame:
    """(doc_id, text_key, start, windows, anchor, content) of every path."""

    def find(batches):
        for batch in batches:
            for words in word_blocks(batch.column(2)):
                row, start, windows, anchor, content = _paths(words, window)
                rows = pa.array(row + words.low)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows),
                     pa.array((start - words.first[row]).astype(np.int32)),
                     pa.array(windows.astype(np.int32)), pa.array(anchor), pa.array(content)],
                    names=["doc_id", "text_key", "start", "windows", "anchor", "content"])

    return docs.select("doc_id", "text_key", "text").mapInArrow(
        find, "doc_id long, text_key long, start int, windows int, anchor long, content long")


def _window_keys(docs: DataFrame, window: int) -> DataFrame:
    """(doc_id, text_key, start, key) of the windows of the listed paths of
    each document (``paths``, an array of start and windows)."""

    def find(batches):
        for batch in batches:
            lists = batch.column(3)
            for words in word_blocks(batch.column(2)):
                rows, starts = [], []
                for i in range(words.low, words.high):
                    for path in lists[i].as_py():
                        rows.append(np.full(path["windows"], i))
                        starts.append(words.first[i - words.low] + path["start"]
                                      + np.arange(path["windows"]))
                row, start = np.concatenate(rows), np.concatenate(starts)
                keys = _span_keys(words.key, start, start + window)
                rows = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows),
                     pa.array((start - words.first[row - words.low]).astype(np.int32)),
                     pa.array(keys.view(np.int64))],
                    names=["doc_id", "text_key", "start", "key"])

    return docs.select("doc_id", "text_key", "text", "paths").mapInArrow(
        find, "doc_id long, text_key long, start int, key long")


def repeated_spans(docs: DataFrame, window: int, stages: Stages) -> DataFrame:
    """(doc_id, text_key, spans): the word ranges (start, windows) of each
    document that an earlier document holds too."""
    paths = stages.save(passage_paths(docs.where("doc_id is not null"), window), "paths")
    nodes = paths.groupBy("anchor", "content").agg(F.min("doc_id").alias("first"))
    # Anchors are written before they are joined: Spark splits a join at a hot
    # anchor only if both sides come straight from a table or a shuffle.
    shared = stages.save(paths.groupBy("anchor").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
        .select("anchor"), "shared")
    nodes = stages.save(nodes.join(shared, "anchor", "left_semi"), "nodes")
    members = paths.join(nodes, ["anchor", "content"])
    later = members.where("first < doc_id").select("doc_id", "text_key", "start", "windows")
    branches = stages.save(nodes.groupBy("anchor").agg(
        F.min("first").alias("low"), F.max("first").alias("high")).where("low < high")
        .select("anchor"), "branches")
    sources = (members.where("first = doc_id").join(branches, "anchor", "left_semi")
               .select("doc_id", "text_key", "start", "windows").distinct()
               .groupBy("doc_id", "text_key")
               .agg(F.collect_list(F.struct("start", "windows")).alias("paths")))
    # a repeated row is read once
    texts = docs.join(sources, ["doc_id", "text_key"])
    keys = stages.save(_window_keys(texts, window), "windows")
    first = keys.groupBy("key").agg(F.min("doc_id").alias("first"),
                                    F.max("doc_id").alias("last")).where("first < last")
    single = (keys.join(first, "key").where("first < doc_id")
              .select("doc_id", "text_key", "start", F.lit(1).alias("windows")).distinct())
    return later.unionByName(single).groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("start", "windows")).alias("spans"))


def remove_repeated_passages(docs: DataFrame, window: int = 50,
                             one_space: bool = False) -> DataFrame:
    """Cut from each text every word that lies in a run of ``window`` words
    which also stands in a document with a smaller doc_id.

    All columns are returned, with ``text`` shortened, plus n_words and
    n_removed.  Windows are judged on the input texts.  The text between
    removed words stays as it is; with ``one_space`` the kept words of every
    text are joined by single spaces instead.  Null texts have no words and
    stay null (empty with ``one_space``).  Rows without doc_id lose nothing
    and take nothing from others, and rows that share a doc_id take nothing
    from each other.
    """
    stages = Stages(docs.sparkSession, "repeated-passages")
    columns = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    keyed = docs.select(F.col("doc_id").cast("long"), "text",
                        F.xxhash64("text").alias("text_key"))
    spans = stages.save(repeated_spans(keyed, window, stages), "spans")
    rest = [c for c in columns if c not in ("doc_id", "text")]
    joined = docs.select(
        F.col("doc_id").cast("long").alias("_id"), F.xxhash64("text").alias("_key"), "text",
        F.struct("doc_id", *rest).alias("_rest")).join(
            spans.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "spans"),
            ["_id", "_key"], "left").select("_rest", "text", "spans")
    schema = joined.select("_rest", "text", F.lit(0).cast("long").alias("n_words"),
                           F.lit(0).cast("long").alias("n_removed")).schema

    def cut(batches):
        for batch in batches:
            texts, counts, removed = [], [], []
            for words in word_blocks(batch.column(1), hashed=False):
                for i in range(words.low, words.high):
                    a, b = words.first[i - words.low], words.first[i - words.low + 1]
                    gone = _covered(batch.column(2)[i].as_py(), b - a, window)
                    counts.append(b - a)
                    removed.append(int(gone.sum()))
                    texts.append(_kept(words, a, b, gone, one_space)
                                 if one_space or removed[-1] else batch.column(1)[i].as_py())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64()),
                 pa.array(removed, pa.int64())], names=["_rest", "text", "n_words", "n_removed"])

    return joined.mapInArrow(cut, schema).select(
        *[F.col("text") if c == "text" else F.col("_rest")[c].alias(c) for c in columns],
        "n_words", "n_removed")


def _covered(spans: list[dict] | None, count: int, window: int) -> np.ndarray:
    steps = np.zeros(count + 1, np.int64)
    for span in spans or []:
        steps[span["start"]] += 1
        steps[span["start"] + span["windows"] + window - 1] -= 1
    return np.cumsum(steps[:-1]) > 0


def _kept(words: Words, a: int, b: int, gone: np.ndarray, one_space: bool) -> str:
    """The text without the words marked ``gone``, or only its other words."""
    if one_space:
        return b" ".join([words.text(j) for j in range(a, b) if not gone[j - a]]).decode()
    edge = np.flatnonzero(np.diff(np.concatenate(([True], gone, [True])).astype(np.int8)))
    runs = zip(edge[::2], edge[1::2])  # of kept words
    return " ".join(words.data[words.start[a + i]:words.end[a + j - 1]].tobytes().decode()
                    for i, j in runs)
