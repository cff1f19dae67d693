"""Toxicity scores by non-negative positive-unlabelled learning.

Only toxic examples are confirmed; everything else is unlabelled and holds
toxic texts too.  The share of toxic texts (the class prior) corrects for
them: the risk of calling a text clean is measured on the unlabelled texts
less the prior's part on the toxic ones, and is kept from falling below zero,
where a flexible model would only memorise the examples.

A text is the set of its lower-case words and word beginnings, hashed into
buckets, so inflected forms of a known word count too.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import Stages
from .words import _BASE_INVERSE, _LOWER_CODES, _BASE, _powers, mix, word_blocks

BUCKETS = 1 << 20
BEGINNINGS = (4, 5, 6)  # bytes of a word; longer words only


def text_features(column: pa.Array) -> list[np.ndarray]:
    """The distinct feature buckets of each text, sorted."""
    found = []
    for words in word_blocks(column, lower=True):
        n = len(words.data)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_LOWER_CODES[words.data] * _powers(_BASE, n), out=sums[1:])
        inverse = _powers(_BASE_INVERSE, n + 1)[words.start]
        kinds = [words.key]
        for length in BEGINNINGS:
            end = np.minimum(words.start + length, words.end)
            kinds.append(mix((sums[end] - sums[words.start]) * inverse + np.uint64(length << 32)))
        features = (np.stack(kinds, axis=1) % np.uint64(BUCKETS)).astype(np.int32)
        found += [np.unique(features[a:b]) for a, b in zip(words.first[:-1], words.first[1:])]
    return found


def _lists(values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All values in one array, and the row each comes from."""
    sizes = [len(v) for v in values]
    return (np.concatenate([*values, np.zeros(0, np.int32)]),
            np.repeat(np.arange(len(values)), sizes))


@dataclass
class ToxicityModel:
    weights: np.ndarray  # by bucket; most are zero
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        features = text_features(column)
        values, row = _lists(features)
        odds = self.bias + np.bincount(row, self.weights[values], len(features))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
        steps: int = 400, rate: float = 0.05, decay: float = 3e-4) -> ToxicityModel:
    """Fit a logistic model to the non-negative PU risk.  Every feature that an
    example has gets a weight."""
    weights = np.zeros(BUCKETS, np.float32)
    if not toxic or not unlabelled:
        return ToxicityModel(weights, float(np.log(prior / (1 - prior))))
    chosen = np.unique(np.concatenate([*toxic, *unlabelled])).astype(np.int64)
    sides = []
    for texts in (toxic, unlabelled):
        values, row = _lists(texts)
        sides.append((np.searchsorted(chosen, values), row, len(texts)))
    w = np.zeros(len(chosen) + 1)
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        odds = [w[-1] + np.bincount(row, w[values], count) for values, row, count in sides]
        chance = [1 / (1 + np.exp(-z)) for z in odds]
        # logistic losses: log(1 + exp(-z)) as toxic, log(1 + exp(z)) as clean
        clean = np.logaddexp(0, odds[1]).mean() - prior * np.logaddexp(0, odds[0]).mean()
        as_clean = [-prior * chance[0] / len(toxic), chance[1] / len(unlabelled)]
        if clean >= 0:
            slopes = [as_clean[0] + prior * (chance[0] - 1) / len(toxic), as_clean[1]]
        else:  # undo what went below zero
            slopes = [-as_clean[0], -as_clean[1]]
        slope = decay * w
        slope[-1] = 0
        for (values, row, _), by_row in zip(sides, slopes):
            slope[:-1] += np.bincount(values, by_row[row], len(chosen))
            slope[-1] += by_row.sum()
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope ** 2
        w -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-9)
    weights[chosen] = w[:-1]
    return ToxicityModel(weights, float(w[-1]))


def _examples(docs: DataFrame, ids: DataFrame, most: int, toxic: bool) -> DataFrame:
    """toxic and features of at most ``most`` of the listed documents, by hash
    order."""
    chosen = ids.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def features(batches):
        for batch in batches:
            found = text_features(batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32()))],
                                             names=["features"])

    return (docs.select("doc_id", "text").join(chosen, "doc_id", "left_semi")
            .select("text").mapInArrow(features, "features array<int>")
            .select(F.lit(toxic).alias("toxic"), "features"))


def telling_features(examples: DataFrame, toxic: int, unlabelled: int, most: int) -> DataFrame:
    """The ``most`` features whose share differs most between ``toxic`` and
    ``unlabelled`` examples, measured in standard errors."""
    seen = examples.select("toxic", F.explode("features").alias("feature")).groupBy(
        "feature").agg((F.count(F.when(F.col("toxic"), 1)) / toxic).alias("in_toxic"),
                       (F.count(F.when(~F.col("toxic"), 1)) / unlabelled).alias("in_rest"))
    error = F.sqrt((F.col("in_rest") * (1 - F.col("in_rest")) + 1 / unlabelled)
                   * (1 / toxic + 1 / unlabelled))
    order = F.abs(F.col("in_toxic") - F.col("in_rest")) / error
    return seen.orderBy(order.desc(), "feature").limit(most).select("feature")


def train_toxicity(docs: DataFrame, labels: DataFrame, most_toxic: int = 3000,
                   most_unlabelled: int = 8000, features: int = 512) -> ToxicityModel:
    """Learn from the documents that ``labels`` (doc_id, toxic) marks toxic and
    from unlabelled ones.

    The prior is the share of toxic rows in ``labels``.  At most ``most_toxic``
    and ``most_unlabelled`` documents are read, chosen by a hash of doc_id.
    Only the ``features`` that tell both kinds apart best get a weight, and
    only they leave the executors, so long texts take no more room than others.
    Null labels and labels without a document are ignored; without any toxic
    example every text gets the prior.
    """
    stages = Stages(docs.sparkSession, "toxicity")
    marked = labels.where("doc_id is not null and toxic is not null").select(
        F.col("doc_id").cast("long"), "toxic")
    toxic, count = marked.agg(F.sum((F.col("toxic") == 1).cast("long")), F.count("*")).first()
    prior = min(max(((toxic or 0) + 0.5) / (count + 1), 0.001), 0.5)
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    examples = stages.save(
        _examples(texts, marked.where("toxic = 1").select("doc_id"), most_toxic, True).unionByName(
            _examples(texts, texts.select("doc_id"), most_unlabelled, False)), "examples")
    found = {r.toxic: r["count"] for r in examples.groupBy("toxic").count().collect()}
    if len(found) < 2:
        return fit([], [], prior)
    telling = telling_features(examples, found[True], found[False], features).collect()
    rows = examples.select("toxic", F.array_intersect(
        "features", F.lit([r.feature for r in telling]).cast("array<int>"))
        .alias("features")).toArrow()
    sides = {True: [], False: []}
    for kind, values in zip(rows.column("toxic").to_pylist(), rows.column("features")):
        sides[kind].append(np.asarray(values.values))
    return fit(sides[True], sides[False], prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, from 0 to 1, to every row; a column of that name is
    replaced.  Only the text counts; null and empty texts get the score of a
    text without features."""
    columns = [c for c in docs.columns if c != "score"]
    shared = docs.sparkSession.sparkContext.broadcast(model)  # four megabytes

    def score(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(shared.value.score(batch.column(1)))],
                names=["row", "score"])

    rows = docs.select(F.struct(*columns).alias("row"), F.col("text"))
    schema = rows.select("row", F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(score, schema).select("row.*", "score")
