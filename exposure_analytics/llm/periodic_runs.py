"""Runs of words that repeat with a period, such as a line pasted ten times.

A run is a longest stretch in which words ``period`` apart are equal, for the
smallest such period.  Every run ends in a square, one period written twice,
that doesn't go on: the suffixes at its two halves agree for exactly one period.
In the suffix array of a text such a pair lies in one LCP interval whose depth
is the period, on different sides of a boundary of that depth.  So for every
boundary the suffixes on the smaller side are taken, and the inverse suffix
array tells whether the suffix one depth before or after lies on the other
side.  Each square found is then rotated to the left as far as the text
agrees, which gives the run; squares of one run are merged.

The suffix array comes from prefix doubling over many texts at once, each
sorted apart.  The ranks of every doubling are kept: two places agree for 2^k
words if their ranks of step k are equal, which measures both common prefixes
and rotations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure_analytics.session import prepare

from .words import Words, word_blocks

PAIRS = 1 << 20  # suffixes tested at once



def _sorted_suffixes(symbol: np.ndarray, row: np.ndarray, end: np.ndarray,
                     least: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray] | None:
    """The suffix array of the words, text after text, the ranks by the first
    1, 2, 4 ... words, and the texts in which some ``least`` words come twice.
    None if there are no such texts."""
    n = len(symbol)
    first = row * (int(symbol.max()) + 1) + symbol
    suffix = np.argsort(first, kind="stable")
    place = np.arange(n)
    rank = np.empty(n, np.int64)
    key, active, length = first[suffix], place, 1
    ranks, texts = [], None
    while True:
        new = np.ones(len(active), bool)
        new[1:] = key[1:] != key[:-1]
        found = rank.copy() if ranks else rank
        found[suffix[active]] = np.maximum.accumulate(np.where(new, active, 0))
        rank = found
        ranks.append(rank.astype(np.int32) if n < 1 << 31 else rank)
        shared = ~new
        shared[:-1] |= ~new[1:]
        active = active[shared]
        if texts is None and (2 * length > least or not len(active)):
            texts = np.unique(row[suffix[active]])
            if not len(texts):
                return None
        if not len(active):
            return suffix, ranks, texts
        at = suffix[active]
        after = at + length
        inside = after < end[at]
        key = rank[at] * (n + 1)
        key[inside] += rank[after[inside]] + 1
        order = np.argsort(key, kind="stable")
        key = key[order]
        suffix[active] = at[order]
        length *= 2


def _common(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, end: np.ndarray) -> np.ndarray:
    """How many words agree from the places ``a`` and ``b`` on."""
    total = np.zeros(len(a), np.int64)
    last = len(end) - 1
    for k in range(len(ranks) - 1, -1, -1):
        x, y = a + total, b + total
        same = (x < end[a]) & (y < end[b])
        same &= ranks[k][np.minimum(x, last)] == ranks[k][np.minimum(y, last)]
        total += same.astype(np.int64) << k
    return total


def _rotated(ranks: list[np.ndarray], at: np.ndarray, period: np.ndarray,
             begin: np.ndarray) -> np.ndarray:
    """How far squares can be rotated to the left."""
    total = np.zeros(len(at), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        x = at - total - (1 << k)
        same = x >= begin
        x = np.maximum(x, 0)
        same &= ranks[k][x] == ranks[k][x + period]
        total += same.astype(np.int64) << k
    return total


def _reach(depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every boundary, the first boundary of those before it that are at
    least as deep, and the last of those after it that are deeper."""
    least = [depth]
    while 2 << (len(least) - 1) <= len(depth):
        half = 1 << (len(least) - 1)
        least.append(np.minimum(least[-1][:-half], least[-1][half:]))
    low = np.arange(len(depth))
    high = low.copy()
    for k in range(len(least) - 1, -1, -1):
        size, row = 1 << k, least[k]
        go = low >= size
        go &= row[np.maximum(low - size, 0)] >= depth
        low -= go * size
        go = high + size < len(depth)
        go &= row[np.minimum(high + 1, len(row) - 1)] > depth
        high += go * size
    return low, high


def _squares(suffix: np.ndarray, place: np.ndarray, depth: np.ndarray
             ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Start and period of every square that doesn't go on.  ``depth`` is the
    common prefix of neighbours in ``suffix``, ``place`` the inverse of it."""
    low, high = _reach(depth)
    boundary = np.flatnonzero(depth > 0)
    low, high, depth = low[boundary], high[boundary], depth[boundary]
    left = boundary - low + 1 <= high - boundary + 1
    start = np.where(left, low, boundary + 1)
    count = np.where(left, boundary - low + 1, high - boundary + 1)
    # the other side, both ends included
    other_low = np.where(left, boundary + 1, low)
    other_high = np.where(left, high + 1, boundary)
    total = np.concatenate([[0], np.cumsum(count)])
    begin = 0
    while begin < len(boundary):
        stop = max(int(np.searchsorted(total, total[begin] + PAIRS, "right")) - 1, begin + 1)
        which = np.repeat(np.arange(begin, stop), count[begin:stop])
        index = np.arange(total[begin], total[stop]) - total[which] + start[which]
        at, period = suffix[index], depth[which]
        for sign in (1, -1):
            mate = at + sign * period
            known = (mate >= 0) & (mate < len(place))
            where = place[np.where(known, mate, 0)]
            known &= (where >= other_low[which]) & (where <= other_high[which])
            yield np.minimum(at, mate)[known], period[known]
        begin = stop


def find_runs(words: Words, shortest: int, times: int) -> tuple[np.ndarray, ...]:
    """row, start, length and period of the runs in a block of texts, in the
    order of row, start and period."""
    none = (np.zeros(0, np.int64),) * 4
    counts = np.diff(words.first)
    if not len(words.key) or counts.max() < shortest:
        return none
    row = np.repeat(np.arange(len(counts)), counts)
    end = words.first[1:][row]
    symbol = np.unique(words.key, return_inverse=True)[1].astype(np.int64)
    # the first and the second period of a run agree for its length less one period
    found = _sorted_suffixes(symbol, row, end, shortest - shortest // times)
    if found is None:
        return none
    suffix, ranks, texts = found
    suffix = suffix[np.isin(row[suffix], texts)]
    place = np.full(len(row), -1)
    place[suffix] = np.arange(len(suffix))
    depth = _common(ranks, suffix[:-1], suffix[1:], end)
    parts = list(_squares(suffix, place, depth))
    if not parts:
        return none
    at, period = (np.concatenate(p) for p in zip(*parts))
    begin = words.first[:-1][row[at]]
    back = _rotated(ranks, at, period, begin)
    start, length = at - back, back + 2 * period
    long = (length >= shortest) & (length >= times * period)
    start, length, period = start[long], length[long], period[long]
    # one stretch has one period, the smallest
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    start, length, period = start[order], length[order], period[order]
    return row[start], start - words.first[:-1][row[start]], length, period


def _collapsed(text: bytes, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> bytes:
    """The words of a text without what runs repeat, joined by one space."""
    words = text.split()  # by the same six characters as the words of a block
    if len(start):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def collapse_runs(docs: DataFrame, shortest: int = 24, times: int = 3) -> DataFrame:
    """Find runs of at least ``shortest`` words and ``times`` periods, and cut
    them down to their first period.

    Returns doc_id, runs (start, length and period in words, by start, then
    period) and text, the words outside the repeated parts joined by one space.
    A word goes if any run repeats it.  Null and empty texts have no runs and an
    empty text; repeated rows are kept; other columns of ``docs`` are not read.
    """
    prepare(docs.sparkSession)

    def run(batches):
        for batch in batches:
            ids, column = batch.column("doc_id"), batch.column("text")
            for words in word_blocks(column):
                row, start, length, period = find_runs(words, shortest, times)
                rows = words.high - words.low
                cut = np.searchsorted(row, np.arange(rows + 1))
                texts = [t.encode() if t else b"" for t in
                         column.slice(words.low, rows).to_pylist()]
                texts = [_collapsed(t, start[a:b], length[a:b], period[a:b])
                         for t, a, b in zip(texts, cut[:-1], cut[1:])]
                runs = pa.StructArray.from_arrays(
                    [pa.array(start), pa.array(length), pa.array(period)],
                    ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(words.low, rows),
                     pa.ListArray.from_arrays(pa.array(cut, pa.int32()), runs),
                     pa.array(texts, pa.binary()).cast(pa.string())],
                    ["doc_id", "runs", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text")).mapInArrow(
        run, f"doc_id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, "
             "text string")
