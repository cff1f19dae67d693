"""From raw documents to a training mix, stage by stage.

Each stage takes the documents that the one before left and returns what it
keeps of them, with the same columns, whatever else they hold; the last one
repeats documents by the weight of their source.  ``run`` writes every stage's result as Parquet in the
shared work folder, so a stage starts from a table, not from a long plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure_analytics.llm.benchmark_overlap import find_benchmark_items
from exposure_analytics.llm.mixing import WORD, mix_sources
from exposure_analytics.llm.near_duplicates import near_duplicate_groups
from exposure_analytics.llm.queries import TOXIC, table
from exposure_analytics.llm.repeated_passages import remove_repeated_passages
from exposure_analytics.llm.storage import Stages
from exposure_analytics.llm.toxicity import score_toxicity, train_toxicity


# Benchmark items with fewer words are too common in ordinary text to tell a leak.
LEAST_ITEM_WORDS = 8


def _packed(docs: DataFrame, *needed: str) -> DataFrame:
    """The columns that an operator reads, and the others as ``document``, so
    that names which the operator uses itself don't touch the caller's."""
    rest = [c for c in docs.columns if c not in needed]
    return docs.select(*needed, (F.struct(*rest) if rest else F.lit(0)).alias("document"))


def _columns(docs: DataFrame, *needed: str) -> list[Column]:
    """The columns of ``docs`` after an operator has worked on it packed."""
    return [F.col(c) if c in needed else F.col("document")[c].alias(c) for c in docs.columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are toxic with a probability of 0.7 or more."""
    model = train_toxicity(docs.select("doc_id", "text"), table(spark, sf_dir, "labels"))
    return score_toxicity(_packed(docs, "text"), model).where(F.col("score") < TOXIC).select(
        *_columns(docs, "text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group of near-duplicates.  Texts that
    share a doc_id are judged one by one, and rows that repeat both are one.
    Documents without doc_id stay."""
    named = docs.where("doc_id is not null")
    if named.groupBy("doc_id").count().where("count > 1").isEmpty():
        dropped = near_duplicate_groups(docs.select("doc_id", "text")).where(
            ~F.col("kept")).select("doc_id").distinct()
        return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    # numbers in the order of doc_id, one for each text
    texts = Stages(spark, "corpus-texts").save(
        named.groupBy("doc_id", F.xxhash64("text").alias("text_key"))
        .agg(F.min(F.struct(*docs.columns)).alias("row")).orderBy("doc_id", "text_key")
        .select("row", F.monotonically_increasing_id().alias("number")), "texts")
    groups = near_duplicate_groups(texts.select(F.col("number").alias("doc_id"), "row.text"))
    dropped = groups.where(~F.col("kept")).select(F.col("doc_id").alias("number"))
    return texts.join(dropped, "number", "left_anti").select("row.*").unionByName(
        docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of 50 words that an earlier document holds out of the texts."""
    cut = remove_repeated_passages(_packed(docs, "doc_id", "text"))
    columns = dict(zip(docs.columns, _columns(docs, "doc_id", "text")))
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
            F.col("document")["n_chars"]).cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return cut.select(*columns.values())


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item, edited or not.  Items of
    fewer than eight words don't count."""
    # texts that share a doc_id are judged one by one
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text"))
    items = table(spark, sf_dir, "benchmark").where(
        F.regexp_count("text", F.lit(WORD)) >= LEAST_ITEM_WORDS)
    leaks = find_benchmark_items(docs.select(key.alias("doc_id"), "text"), items)
    keyed = docs.select(key.alias("key"), F.struct("*").alias("document"))
    return keyed.join(leaks.select(F.col("doc_id").alias("key")).distinct(), "key",
                      "left_anti").select("document.*")


def repeat_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix itself: every document as often as its source's weight asks,
    numbered from 1 by ``copy`` (with leading underscores if that name is taken)."""
    name = "copy"
    while name in (c.lower() for c in docs.columns):
        name = "_" + name
    needed = ("doc_id", "text", "source")
    mixed = mix_sources(_packed(docs, *needed)).where("copies > 0")
    number = F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias(name)
    return mixed.select(*_columns(docs, *needed), number)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", repeat_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    stages = Stages(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stages.save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
