"""A modified Kneser-Ney bigram model, counted in Spark and read from files.

Counts are kept as sorted arrays of 64-bit hashes with their counts beside
them, a file for each range of hashes, in the shared work folder.  Workers map
the files into memory, so all workers of a machine share one copy and a model
may be larger than their memory.

The probability of a word after another one interpolates the pair's discounted
count with the number of different words that the word follows, which is
discounted and interpolated with the uniform distribution in turn.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import Stages
from .words import mix, word_blocks

END = np.uint64(0x454E44)  # the token before and after every text
PART_CHARS = 8_000_000  # of text for each range of hashes
_CHUNK = 2_000_000  # tokens counted together before the shuffle
# Of a word: pairs that it starts, how many of those stand once, twice and more
# often in the text, and how many different words it follows.
_WORD_COUNTS = ("count", "ones", "twos", "more", "follows")


def _token_blocks(column: pa.Array):
    """The tokens of each block of texts, every text followed by END, and the
    index of each text's first token."""
    for words in word_blocks(column, lower=True):
        rows = words.high - words.low
        place = np.arange(len(words.key)) + np.repeat(np.arange(rows), np.diff(words.first))
        tokens = np.full(len(words.key) + rows, END)
        tokens[place] = words.key
        yield tokens, words.first + np.arange(rows + 1)


def _before(tokens: np.ndarray) -> np.ndarray:
    return np.concatenate(([END], tokens[:-1]))


def _pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + word)


def _ranges(key: np.ndarray, bits: int) -> np.ndarray:
    return (mix(key) >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(
        len(key), np.int64)


def _summed(before: np.ndarray, word: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct pairs, by the word before, and their total counts."""
    order = np.lexsort((word, before))
    before, word = before[order], word[order]
    first = np.flatnonzero(np.concatenate((
        [True], (before[1:] != before[:-1]) | (word[1:] != word[:-1])))[:len(before)])
    return before[first], word[first], np.add.reduceat(n[order], first) if len(first) else n


def _save(folder: str, name: str, sizes: np.ndarray, key: np.ndarray,
          **counts: np.ndarray) -> None:
    """Write a range, counts in the least width that holds them, so that a
    repeated task replaces it by an equal one."""
    columns = {"key": key} | {c: n.astype(np.min_scalar_type(n.max(initial=0)))
                              for c, n in counts.items()}
    rows = pa.RecordBatch.from_pydict(columns, metadata={"sizes": sizes.tobytes()})
    draft = f"{folder}/{uuid.uuid4().hex}.draft"
    with pa.ipc.new_file(draft, rows.schema) as file:
        file.write_batch(rows)
    os.replace(draft, f"{folder}/{name}.arrow")


@lru_cache(maxsize=8192)
def _mapped(path: str) -> dict[str, np.ndarray] | None:
    """The columns of a written range.  Each worker opens a range once: a large
    corpus has thousands of them, and every block of text reads most."""
    if not os.path.exists(path):
        return None
    with pa.memory_map(path) as file:  # the map outlives the open file
        rows = pa.ipc.open_file(file).get_batch(0)
    return {c: rows.column(c).to_numpy() for c in rows.schema.names}


def _counts_of_counts(n: np.ndarray) -> np.ndarray:
    """How many of ``n`` are 1, 2, 3, 4 and above 2, and their sum."""
    return np.array([*((n == i).sum() for i in (1, 2, 3, 4)), (n > 2).sum(), n.sum()], np.int64)


def _discounts(counts: np.ndarray) -> np.ndarray:
    """What 1, 2 and larger counts give up (index 0 is unused)."""
    ones, twos, threes, fours = (float(x) for x in counts[:4])
    ratio = ones / (ones + 2 * twos) if ones else 0.5
    pairs = ((1, ones, twos), (2, twos, threes), (3, threes, fours))
    return np.array([0, *(np.clip(i - (i + 1) * ratio * b / a, 0.05, i - 0.05) if a else i / 2
                          for i, a, b in pairs)])


@dataclass
class LanguageModel:
    """Where the arrays are and the numbers that all words share.  ``tokens``
    counts all training tokens, ``words`` the distinct ones."""

    folder: str
    bits: int
    tokens: int
    words: int
    pair_discounts: np.ndarray
    word_counts: np.ndarray

    def _read(self, name: str, part: int, key: np.ndarray, *columns: str) -> list[np.ndarray]:
        """The values beside ``key`` in a sorted array; zero where it has none."""
        known = _mapped(f"{self.folder}/{name}-{part}.arrow")
        if known is None:
            return [np.zeros(len(key), np.int64) for _ in columns]
        at = np.minimum(np.searchsorted(known["key"], key), len(known["key"]) - 1)
        found = known["key"][at] == key
        return [known[c][at] * found for c in columns]

    def _lookup(self, name: str, key: np.ndarray, *columns: str) -> np.ndarray:
        """Read many keys, range by range."""
        part = _ranges(key, self.bits)
        order = np.lexsort((key, part))
        bounds = np.searchsorted(part[order], np.arange((1 << self.bits) + 1))
        values = np.zeros((len(columns), len(key)), np.int64)
        for i in np.flatnonzero(np.diff(bounds)):
            rows = order[bounds[i]:bounds[i + 1]]
            values[:, rows] = self._read(name, i, key[rows], *columns)
        return values

    def log10(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's count and log10 probability after the one before."""
        distinct, place = np.unique(tokens, return_inverse=True)
        count, ones, twos, more, follows = self._lookup("words", distinct, *_WORD_COUNTS)
        d = _discounts(self.word_counts)
        total = max(self.word_counts[5], 1)
        left = (d[1:] @ self.word_counts[[0, 1, 4]]) / total if self.word_counts[5] else 1.0
        lower = ((follows - d[np.minimum(follows, 3)]) / total + left / (self.words + 1))[place]
        before = np.concatenate(([np.searchsorted(distinct, END)], place[:-1]))
        d = self.pair_discounts
        seen = np.maximum(count, 1)
        left = np.where(count > 0, (d[1] * ones + d[2] * twos + d[3] * more) / seen, 1.0)
        pair, = self._lookup("pairs", _pair_keys(distinct[before], tokens), "count")
        chance = (pair - d[np.minimum(pair, 3)]) / seen[before] + left[before] * lower
        return count[place], np.log10(chance)


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Count all tokens and token pairs of the whole texts of ``docs``.

    The work folder must be mounted on every machine, because workers map its
    files.  Null texts count as empty.
    """
    stages = Stages(docs.sparkSession, "language-model")
    parsed = urlparse(stages.folder)
    if parsed.scheme not in ("", "file"):
        raise ValueError(f"workers cannot map {parsed.scheme}: files into memory; name a mounted "
                         "shared folder in spark.checkpoint.dir")
    folder = f"{parsed.path}/arrays"
    os.makedirs(folder)
    chars = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(4, int(chars // PART_CHARS).bit_length())

    def count(batches):
        held, size = [], 0
        for batch in _ended(batches):
            for tokens, _ in _token_blocks(batch) if batch is not None else ():
                before = _before(tokens)
                held.append(_summed(before, tokens, np.ones(len(tokens), np.int64)))
                size += len(held[-1][0])
            if held and (batch is None or size > _CHUNK):
                before, word, n = _summed(*(np.concatenate(x) for x in zip(*held)))
                # by the pair, so the pairs of a very common word are spread
                part = _ranges(_pair_keys(before, word), bits)
                order = np.argsort(part, kind="stable")
                bounds = np.searchsorted(part[order], np.arange((1 << bits) + 1))
                parts = np.flatnonzero(np.diff(bounds))
                rows = [order[bounds[i]:bounds[i + 1]] for i in parts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(parts.astype(np.int32)),
                     *(pa.array([x[r].astype(kind).tobytes() for r in rows], pa.binary())
                       for x, kind in ((before, np.uint64), (word, np.uint64), (n, np.uint32)))],
                    names=["part", "before", "word", "n"])
                held, size = [], 0

    def merge(key, group):
        before, word, n = _summed(*(
            np.frombuffer(b"".join(group.column(c).to_pylist()), kind)
            for c, kind in (("before", np.uint64), ("word", np.uint64), ("n", np.uint32))))
        pairs = _pair_keys(before, word)
        order = np.argsort(pairs)
        part = key[0].as_py()
        _save(folder, f"pairs-{part}", key=pairs[order], count=n[order],
              sizes=_counts_of_counts(n))
        # what this range adds to the totals of its words, in either place
        first = np.flatnonzero(np.concatenate(([True], before[1:] != before[:-1])))
        follows, times = np.unique(word, return_counts=True)
        words = np.union1d(before[first], follows)
        totals = np.zeros((len(_WORD_COUNTS), len(words)), np.uint32)
        totals[:4, np.searchsorted(words, before[first])] = [
            np.add.reduceat(x.astype(np.int64), first) for x in (n, n == 1, n == 2, n > 2)]
        totals[4, np.searchsorted(words, follows)] = times
        into = _ranges(words, bits)
        order = np.argsort(into, kind="stable")
        bounds = np.searchsorted(into[order], np.arange((1 << bits) + 1))
        parts = np.flatnonzero(np.diff(bounds))
        rows = [order[bounds[i]:bounds[i + 1]] for i in parts]
        return pa.table({"part": pa.array(parts.astype(np.int32)),
                         "word": pa.array([words[r].tobytes() for r in rows], pa.binary()),
                         # count by count, as equal ones side by side take less room
                         "totals": pa.array([totals[:, r].tobytes() for r in rows], pa.binary())})

    def place(key, group):
        word, each = np.unique(np.frombuffer(b"".join(group.column("word").to_pylist()), np.uint64),
                               return_inverse=True)
        totals = np.concatenate([np.frombuffer(t, np.uint32).reshape(len(_WORD_COUNTS), -1)
                                 for t in group.column("totals").to_pylist()], axis=1)
        totals = {c: np.bincount(each, totals[i]).astype(np.int64)
                  for i, c in enumerate(_WORD_COUNTS)}
        _save(folder, f"words-{key[0].as_py()}", key=word, **totals,
              sizes=_counts_of_counts(totals["follows"]))
        return pa.table({"words": pa.array([int((totals["follows"] > 0).sum())], pa.int64())})

    chunks = docs.select("text").mapInArrow(
        count, "part int, before binary, word binary, n binary")
    totals = chunks.groupBy("part").applyInArrow(merge, "part int, word binary, totals binary")
    words = totals.groupBy("part").applyInArrow(place, "words long").agg(F.sum("words")).first()[0]
    sizes = {name: sum((np.frombuffer(pa.ipc.open_file(f"{folder}/{f}").schema.metadata[b"sizes"],
                                      np.int64) for f in os.listdir(folder)
                        if f.startswith(name) and f.endswith(".arrow")),
                       np.zeros(6, np.int64)) for name in ("pairs", "words")}
    return LanguageModel(folder, bits, int(sizes["pairs"][5]), words or 0,
                         _discounts(sizes["pairs"]), sizes["words"])


def _ended(batches):
    """The text column of every batch, then None."""
    for batch in batches:
        yield batch.column(0)
    yield None


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score whole texts: adds n_tokens (words and one end), n_known (tokens
    seen in training), base_score (log10 probability by add-one word counts)
    and score (log10 probability by the model); columns of these names are
    replaced.  Null texts score as empty ones."""
    added = ["n_tokens", "n_known", "base_score", "score"]
    columns = [c for c in docs.columns if c not in added]

    def score(batches):
        for batch in batches:
            results = []
            for tokens, first in _token_blocks(batch.column(1)):
                count, chance = model.log10(tokens)
                base = np.log10((count + 1) / (model.tokens + model.words + 1))
                known = (count > 0).astype(np.int64)
                results.append([np.diff(first), *(np.add.reduceat(x, first[:-1])
                                                  for x in (known, base, chance))])
            if results:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(np.concatenate(x)) for x in zip(*results))],
                    names=["row", *added])

    rows = docs.select(F.struct(*columns).alias("row"), F.col("text"))
    long, double = F.lit(0).cast("long"), F.lit(0.0)
    schema = rows.select("row", *(x.alias(c) for x, c in zip((long, long, double, double),
                                                            added))).schema
    return rows.mapInArrow(score, schema).select("row.*", *added)
