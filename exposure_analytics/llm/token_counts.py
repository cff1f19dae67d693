"""Token counts of a unigram tokenizer without its tokens.

Of all ways to cut a word into vocabulary pieces the tokenizer takes the one
with the highest score total.  An Aho-Corasick automaton finds every piece that
ends at a character; the best total up to there and its number of pieces are
all that is kept.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure_analytics.session import prepare

from .words import word_blocks

MARK = "▁"  # stands before every word
_UNKNOWN = 10.0  # below the lowest score of the vocabulary
_REMEMBERED = 500_000


def read_pieces(path: str | None = None) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model, without its control and
    byte pieces.  ``path`` defaults to piece_bpe_32k.model in TOKENIZER_DIR."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(
        os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


class PieceCounter:
    """Counts the pieces of words.  Among equal totals the cut whose last piece
    is longest wins.  A character without a piece of its own may be an unknown
    piece; neighbouring unknown pieces count as one."""

    def __init__(self, pieces: Sequence[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        if pieces:
            self.automaton.make_automaton()
        self.unknown = min((score for _, score in pieces), default=0.0) - _UNKNOWN
        self.known: dict[int, int] = {}

    def count(self, word: str) -> int:
        size = len(word)
        total, pieces, open_ = [0.0] + [None] * size, [0] * (size + 1), [False] * (size + 1)
        at, single = 0, False

        def close(end, single):
            # the unknown piece starts last, so it must be better, not equal
            if not single:
                value = total[end - 1] + self.unknown
                if total[end] is None or value > total[end]:
                    total[end], open_[end] = value, True
                    pieces[end] = pieces[end - 1] + (not open_[end - 1])

        for end, (length, score) in self.automaton.iter(word) if len(self.automaton) else ():
            while at < end:
                at += 1
                close(at, single)
                single = False
            single = single or length == 1
            start = end + 1 - length
            value = total[start] + score
            if total[end + 1] is None or value > total[end + 1]:  # longest pieces come first
                total[end + 1], pieces[end + 1], open_[end + 1] = value, pieces[start] + 1, False
        while at < size:
            at += 1
            close(at, single)
            single = False
        return pieces[size]

    def count_texts(self, column: pa.Array) -> np.ndarray:
        """Pieces of every text: of its words, each after a MARK."""
        counts = []
        for words in word_blocks(column):
            key, first, place = np.unique(words.key, return_index=True, return_inverse=True)
            if len(self.known) > _REMEMBERED:
                self.known.clear()
            each = np.zeros(len(key), np.int64)
            for i, (k, j) in enumerate(zip(key.tolist(), first.tolist())):
                n = self.known.get(k)
                if n is None:
                    n = self.known[k] = self.count(MARK + words.text(j).decode())
                each[i] = n
            sums = np.concatenate(([0], np.cumsum(each[place])))
            counts.append(np.diff(sums[words.first]))
        return np.concatenate([np.zeros(0, np.int64), *counts])


def count_tokens(docs: DataFrame, pieces: Sequence[tuple[str, float]]) -> DataFrame:
    """Add n_tokens, the number of pieces of each whole text, to every row; a
    column of that name is replaced.  White space only separates words.  Null
    and empty texts have none."""
    spark = prepare(docs.sparkSession)
    columns = [c for c in docs.columns if c != "n_tokens"]
    shared = spark.sparkContext.broadcast(list(pieces))  # a vocabulary: a few megabytes

    def count(batches):
        counter = PieceCounter(shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counter.count_texts(batch.column(1)))],
                names=["row", "n_tokens"])

    rows = docs.select(F.struct(*columns).alias("row"), F.col("text"))
    schema = rows.select("row", F.lit(0).cast("long").alias("n_tokens")).schema
    return rows.mapInArrow(count, schema).select("row.*", "n_tokens")
