"""Documents that hold benchmark items, word for word or slightly edited.

An item leaks into a document if a window of as many words as the item is
within ``EDITS`` of its words, counted in inserted, deleted or replaced words.
A document shorter than the item is compared as a whole.
Windows and items are embedded by random walks (CGK): a pointer reads the same
word or the next one as a coin tossed for the word says, so two sequences that
differ by a few edits fall into step again and their walks differ in few
places, whatever was shifted.  Hashes of a few sampled places bring similar
ones together; enough independent walks reach the target recall.  Long walks
stay out of step for longer, so long items get more of them.  The edit distance
of every match is then computed exactly.  Items of a few words leave no room for
edits and are looked up by the hash of all their words.  Documents shorter than
an item lack words, which puts walks out of step for good; they meet it by a
piece that no edit touched.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import Stages
from .words import Words, mix, sequence_keys, word_blocks

EDITS = 0.2
SAMPLED = 2  # places of a walk in one hash
RECALL = 0.99
HASHES_EACH = 6
EDITED_WORDS = 8  # shorter items match word for word only
_SLOTS = 1 << 24
_CELLS = 100_000  # words compared side by side
_HELD = 2_000_000  # words of windows held at once


def hashes_needed(length: int, recall: float = RECALL) -> int:
    """Hashes after which an item of ``length`` words has met a window at the
    allowed distance with this probability.

    Hashes of one walk succeed or fail together, so whole walks are counted.
    By measurements on pairs of 8 to 1,600 words, with words replaced or with
    words left out and put in, ``n`` walks all miss with a probability of about
    ``exp(-n / (0.9 + length / 110))``.
    """
    return HASHES_EACH * math.ceil(-math.log(1 - recall) * (0.9 + length / 110))


def walk_hashes(key: np.ndarray, start: np.ndarray, length: int, hashes: int) -> np.ndarray:
    """``hashes`` hashes of each window of ``length`` words, by samples of
    ``HASHES_EACH`` for every walk."""
    key = np.append(key, np.uint64(0))
    found = np.empty((hashes, len(start)), np.uint64)
    for first in range(0, hashes, HASHES_EACH):
        coins = np.random.default_rng([first, length])
        factors = coins.integers(0, 1 << 63, 2 * length, dtype=np.uint64) * 2 + 1
        last = 3 * length // 2
        sampled = [[] for _ in range(last)]
        for i in range(first, min(first + HASHES_EACH, hashes)):
            found[i] = i * 1000003 + length
            for place in coins.choice(last, SAMPLED, replace=False):
                sampled[place].append(i)
        at, end = start.copy(), start + length
        for factor, here in zip(factors, sampled):
            word = key[at]
            for i in here:
                found[i] = mix(found[i] + word)
            at += ((word * factor) >> np.uint64(63)).view(np.int64)
            np.minimum(at, end, out=at)  # the rest of the walk reads what follows
    return found


def edits_allowed(length: int) -> int:
    return int(EDITS * length) if length >= EDITED_WORDS else 0


def window_hashes(key: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """The hashes by which windows meet items of ``length`` words."""
    if length < EDITED_WORDS:
        return sequence_keys(key, length)[start][None]
    return walk_hashes(key, start, length, hashes_needed(length))


def piece_hashes(key: np.ndarray, length: int) -> tuple[np.ndarray, int]:
    """Hashes of the pieces that start at each word, and the words in a piece.
    An item of ``length`` words has one piece more than edits are allowed, so
    one at least stays whole."""
    size = length // (edits_allowed(length) + 1)
    return mix(sequence_keys(key, size) + np.uint64(length)), size


def edit_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Words to insert, delete or replace to make each row of ``b`` of the same
    row of ``a``."""
    steps = np.arange(b.shape[1] + 1, dtype=np.int32)
    row = np.tile(steps, (len(b), 1))
    for i in range(a.shape[1]):
        best = np.minimum(row[:, 1:] + 1, row[:, :-1] + (b != a[:, i:i + 1]))
        row[:, 0] = i + 1
        row[:, 1:] = best
        row = np.minimum.accumulate(row - steps, axis=1) + steps
    return row[:, -1]


def _pair_slots(key: np.ndarray, length: int) -> np.ndarray:
    """Slot of each two consecutive words, for items of one length or all."""
    return (mix(sequence_keys(key, 2) + np.uint64(length)) % np.uint64(_SLOTS)).astype(np.int64)


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """(item_id, keys, hashes, slots) of every item that has words."""

    def embed(batches):
        for batch in batches:
            rows, keys, hashes, slots = [], [], [], []
            for words in word_blocks(batch.column(1), lower=True):
                for i in range(words.high - words.low):
                    key = words.key[words.first[i]:words.first[i + 1]]
                    if not len(key):
                        continue
                    rows.append(i + words.low)
                    keys.append(key.view(np.int64))
                    pieces, size = piece_hashes(key, len(key))
                    pieces = pieces[::size][:edits_allowed(len(key)) + 1]
                    whole = window_hashes(key, np.zeros(1, np.int64), len(key))[:, 0]
                    hashes.append(np.concatenate((whole, pieces)).view(np.int64))
                    slots.append(np.concatenate((_pair_slots(key, 0), _pair_slots(key, len(key)))))
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(keys, longs),
                 pa.array(hashes, longs), pa.array(slots, longs)],
                names=["item_id", "keys", "hashes", "slots"])

    return benchmark.select(F.col("item_id").cast("long"), "text").mapInArrow(
        embed, "item_id long, keys array<long>, hashes array<long>, slots array<long>")


def _bitmap(items: DataFrame, column: str) -> np.ndarray:
    """Which of ``_SLOTS`` slots the items fill: two megabytes, packed, however
    many items there are."""
    slots = items.select(F.explode(column).alias("slot")).select(
        F.pmod("slot", F.lit(_SLOTS)).alias("slot"))
    parts = slots.groupBy(F.floor(F.col("slot") / 64).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 AS int))")).alias("bits")).toArrow()
    packed = np.zeros(_SLOTS // 64, np.int64)
    packed[parts.column("word").to_numpy()] = parts.column("bits").to_numpy()
    return packed


def _filled(packed: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (packed[slots >> 6] >> (slots & 63)) & 1 == 1


def _pairs_needed(length: int) -> int:
    """Pairs of words that a match shares with its item: an edit changes two at
    most, and a word left out one."""
    return length - 1 - 2 * edits_allowed(length)


def _likely_windows(words: Words, lengths: list[int], pairs: np.ndarray, known: np.ndarray):
    """(starts, length) of the windows of a block that may hold an item."""
    for length in lengths:
        enough = _pairs_needed(length)
        start = np.flatnonzero(known[length - 1:-1] - known[:-length] >= enough)
        row = np.searchsorted(words.first, start, "right") - 1
        start = start[start + length <= words.first[row + 1]]
        for part in np.array_split(start, len(start) * max(length, 200) // _HELD + 1):
            inside = words.key[part[:, None] + np.arange(length)].ravel()
            own = np.zeros(len(inside), np.int32)
            own[:-1] = _filled(pairs, _pair_slots(inside, length))
            part = part[own.reshape(-1, length)[:, :-1].sum(axis=1) >= enough]
            if len(part):
                yield part, length


def _meeting_windows(words: Words, lengths: list[int], pairs: np.ndarray, hashes: np.ndarray):
    """(row, start, end, length, hashes) of the windows of a block that meet
    items of ``length`` words."""
    known = np.zeros(len(words.key) + 1, np.int32)
    np.cumsum(_filled(pairs, _pair_slots(words.key, 0)), out=known[1:len(words.key)])
    for start, length in _likely_windows(words, lengths, pairs, known):
        met = window_hashes(words.key, start, length).view(np.int64)
        filled = _filled(hashes, met % _SLOTS)
        row = np.searchsorted(words.first, start, "right") - 1
        likely = np.flatnonzero(filled.any(axis=0))
        if length < EDITED_WORDS:  # alike, so the first of a document is the best
            likely = likely[np.unique(np.stack((row[likely], met[0, likely])), axis=1,
                                      return_index=True)[1]]
        for at in likely:
            yield row[at], start[at], start[at] + length, length, met[filled[:, at], at]
    size = np.diff(words.first)
    for length in lengths:
        short = np.flatnonzero((size < length) & (size >= length - edits_allowed(length)))
        shared = known[words.first[short + 1] - 1] - known[words.first[short]]
        for row in short[shared >= _pairs_needed(length)]:
            start, end = words.first[row], words.first[row + 1]
            met = piece_hashes(words.key[start:end], length)[0].view(np.int64)
            met = met[_filled(hashes, met % _SLOTS)]
            if len(met):
                yield row, start, end, length, met


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark item that a document holds: doc_id, item_id, start (the
    word at which the best match starts), words (of the match) and edits.

    ``benchmark`` has item_id and text.  A-Z count as a-z.  Items with fewer
    than eight words match word for word only; ``words`` tells them apart, as
    the shortest are common in any text.  Texts without words match nothing.
    Rows without doc_id or item_id are left out; a repeated document or item
    gives one row.
    """
    stages = Stages(docs.sparkSession, "benchmark-overlap")
    spark = docs.sparkSession
    items = stages.save(benchmark_items(benchmark.where("item_id is not null")), "items")
    lengths = [r[0] for r in items.select(F.size("keys").alias("n")).distinct().sort("n").collect()]
    shared = spark.sparkContext.broadcast((_bitmap(items, "slots"), _bitmap(items, "hashes")))

    def find(batches):
        pairs, hashes = shared.value
        longs = pa.list_(pa.int64())

        def table(ids, rows, starts, sizes, found, windows):
            return pa.RecordBatch.from_arrays(
                [ids.take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                 pa.array(sizes, pa.int64()), pa.array(found, longs), pa.array(windows, longs)],
                names=["doc_id", "start", "words", "hashes", "window"])

        for batch in batches:
            made, held = ([], [], [], [], []), 0
            for words in word_blocks(batch.column(1), lower=True):
                for row, start, end, length, met in _meeting_windows(words, lengths, pairs, hashes):
                    for column, value in zip(made, (
                            row + words.low, start - words.first[row], length, met,
                            words.key[start:end].view(np.int64))):
                        column.append(value)
                    held += length
                    if held > _HELD:
                        yield table(batch.column(0), *made)
                        made, held = ([], [], [], [], []), 0
            yield table(batch.column(0), *made)

    # Windows and items meet by hash alone; their words, which may be many, are
    # added once for each pair.
    windows = stages.save(
        docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(
            find, "doc_id long, start long, words long, hashes array<long>, window array<long>")
        .withColumn("window_id", F.monotonically_increasing_id()), "windows")
    by_hash = items.select(
        "item_id", F.size("keys").alias("words"), F.explode("hashes").alias("hash"))
    pairs = windows.select("window_id", "words", F.explode("hashes").alias("hash")).join(
        by_hash, ["hash", "words"]).select("window_id", "item_id").distinct()
    pairs = pairs.join(windows, "window_id").join(items, "item_id").where(
        F.size("keys") == F.col("words")).select(
            "doc_id", "item_id", "start", F.size("window").cast("long").alias("words"),
            F.when(F.col("words") < EDITED_WORDS, 0).otherwise(F.floor(F.col("words") * EDITS))
            .cast("long").alias("allowed"), "window", "keys")

    def verify(batches):
        for batch in batches:
            windows, items = batch.column(5), batch.column(6)
            sizes = np.stack([pc.list_value_length(x).to_numpy() for x in (windows, items)])
            edits = np.zeros(len(windows), np.int64)
            for size in np.unique(sizes, axis=1).T:
                rows = np.flatnonzero((sizes == size[:, None]).all(axis=0))
                for part in np.array_split(rows, len(rows) * int(size[1]) // _CELLS + 1):
                    a, b = (x.take(pa.array(part)).flatten().to_numpy().reshape(len(part), n)
                            for x, n in zip((windows, items), size))
                    edits[part] = edit_distances(a, b)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(edits, pa.int64())],
                names=["doc_id", "item_id", "start", "words", "allowed", "edits"])

    near = pairs.mapInArrow(verify, "doc_id long, item_id long, start long, words long, "
                            "allowed long, edits long").where("edits <= allowed")
    return near.groupBy("doc_id", "item_id").agg(
        F.min(F.struct("edits", "start", "words")).alias("best")).select(
            "doc_id", "item_id", "best.start", "best.words", "best.edits")
