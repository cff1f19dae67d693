"""Each preparation step over a folder of tables, with production settings.

The functions take the session and the folder that holds ``<table>.parquet``
and return one row per input row, vector, conversation or finding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure_analytics.session import prepare

from .benchmark_overlap import find_benchmark_items
from .chat import format_conversations, read_conversations, reply_paths, threads
from .language_model import score_texts, train_language_model
from .merkle import build_manifest, folded, leaf_digest, proof_digest
from .mixing import mix_sources
from .near_duplicates import near_duplicate_groups
from .periodic_runs import collapse_runs
from .repeated_passages import remove_repeated_passages
from .revisits import resolve_revisits
from .token_counts import count_tokens, read_pieces
from .toxicity import score_toxicity, train_toxicity
from .virtual_slots import shard_documents

TOXIC = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _remainder(divisor: int) -> Column:
    """A fixed fold of a document, by the checksum of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, by a model of six sevenths of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(_remainder(7) == 2, F.lit(False))
    model = train_language_model(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 50-word runs that an earlier
    one holds, as a digest of its words."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, one_space=True).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its place."""
    return find_benchmark_items(table(spark, folder, "documents"),
                                table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(_remainder(3) == 1, F.lit(False))
    model = train_toxicity(docs.where(~held_out),
                           table(spark, folder, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, by the vocabulary in TOKENIZER_DIR."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, read_pieces()).select("doc_id", "n_tokens")


def resolved_revisits(captures: DataFrame) -> DataFrame:
    """Revisits with the response they stand for and a digest of its body."""
    return resolve_revisits(captures).select(
        "capture_id", "url", "fetched_at", "status", "response_id",
        F.size("headers").alias("n_headers"), F.length("body").alias("body_chars"),
        F.sha2("body", 256).alias("body_sha256"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Conversations written in the chat template and read back from it:
    digests of their turns and of the text that a model learns from."""
    back = read_conversations(format_conversations(reply_paths(threads(turns), best=1)))
    said = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        F.col("path.conv_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles."""
    return near_duplicate_groups(table(spark, folder, "documents").select("doc_id", "text"),
                                 percent=85)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mix_sources(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of near equal bytes, with each document's place in its shard."""
    return shard_documents(table(spark, folder, "documents"), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot")


def proved_documents(docs: DataFrame) -> DataFrame:
    """Check received copies of documents against the root of the originals.
    ``docs`` has the original columns and ``received``, a struct of the copy's."""
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    manifest = build_manifest(docs.select(
        F.col("lang").alias("tree"),
        F.struct("doc_id", leaf_digest(*[F.col("received")[c] for c in fields])
                 .alias("received")).alias("item"),
        leaf_digest(*[F.col(c) for c in fields]).alias("digest")))
    root = F.lit(manifest.root)
    return (manifest.proofs()
            .withColumn("folded_root", folded(F.col("item.received"), F.col("steps")))
            .select("item.doc_id", F.col("digest").alias("leaf"),
                    F.col("group_digest").alias("subroot"), root.alias("root"),
                    proof_digest(F.col("steps")).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == root).alias("verified")))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: how many, the one with the most
    repetitions, and digests of all runs and of the text without them."""
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(
        ",", r["start"], r["length"], r["period"])), "\n")
    return (collapse_runs(docs)
            .withColumn("best", F.array_min(F.transform("runs", lambda r: F.struct(
                (-r["length"] / r["period"]).alias("order"), r["start"].alias("start"),
                r["period"].alias("period"), r["length"].alias("length")))))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start",
                    "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n")))
                           .otherwise(""), 256).alias("runs_sha256"),
                    F.sha2("text", 256).alias("collapsed_sha256")))
