"""Conversations from reply trees, formatted for training.

Messages name the message they reply to.  Every path from a first message to a
last reply is a possible conversation; paths are ranked by the scores of their
messages and the best ones are formatted.  The trees are followed by
self-joins that double the distance with each pass, so a thread of a thousand
turns takes ten passes.

Turns are written ``<|role|>text<|end|>``.  Texts may hold anything, control
strings of this or other templates included: ``<`` becomes ``\\l``, ``[`` becomes
``\\s`` and a backslash two, so no text can open a control string and reading
back is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import Stages

END = "<|end|>"
LEARNT = "assistant"
_ESCAPES = (("<", r"\l"), ("[", r"\s"), ("|", r"\p"))


def escape(text: Column, role: bool = False) -> Column:
    """Write ``text`` without control strings; in a ``role`` bars are escaped
    as well."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for plain, code in _ESCAPES[:3 if role else 2]:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    def part(x):
        for plain, code in _ESCAPES:
            x = F.replace(x, F.lit(code), F.lit(plain))
        return x
    return F.array_join(F.transform(F.split(text, r"\\\\", -1), part), "\\")


def threads(turns: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as reply trees with one
    branch: each row answers the one before it.  Rows are in the order of
    turn, role and text, nulls first."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.withColumn("place", F.row_number().over(order))
    return placed.select(
        F.col("conv_id").alias("tree"), F.struct("conv_id", "place").alias("id"),
        F.when(F.col("place") > 1, F.struct("conv_id", (F.col("place") - 1).alias("place")))
        .alias("parent"), F.lit(0.0).alias("score"), "role", "text")


def _path_totals(last: DataFrame, jumps: list[DataFrame], scores: DataFrame) -> DataFrame:
    """path, tree and total score of the paths that end in ``last``, one row for
    each: the longest jumps first, every path is at its first message after all."""
    at = last.join(scores.select("id", "tree"), "id").select(
        "path", "tree", "id", F.lit(0.0).alias("total"))
    for jump in reversed(jumps):
        at = at.join(jump, F.col("id") == F.col("from"), "left").select(
            "path", "tree", F.coalesce("to", "id").alias("id"),
            (F.col("total") + F.coalesce("passed", F.lit(0.0))).alias("total"))
    return at.join(scores.select("id", "own"), "id").select(
        "path", "tree", (F.col("total") + F.col("own")).alias("total"))


def reply_paths(messages: DataFrame, best: int | None = None) -> DataFrame:
    """(path, turn, role, text, ...) of the conversations in reply trees.

    ``messages`` has tree, id, parent (null for a first message) and score,
    besides the columns to keep; of these, path and turn are replaced.
    ``path`` is the id of the last reply.  With
    ``best``, only so many paths of a tree are written out: those with the highest
    score total (null counts as 0), the smaller id first among equals.  A path
    belongs to the tree that its last reply names.
    Messages whose parent is missing start a path; those on a circle of
    replies are never reached and left out.  Ids must be unique; of repeated
    ones the least row counts.
    """
    stages = Stages(messages.sparkSession, "reply-paths")
    extra = [c for c in messages.columns if c not in ("id", "parent", "path", "turn")]
    single = stages.save(messages.where("id is not null").groupBy("id").agg(
        F.min(F.struct("parent", F.struct(*extra).alias("message"))).alias("m")).select(
            "id", "m.*"), "messages")
    ids = single.select(F.col("id").alias("known"))
    score = F.coalesce(F.col("message.score"), F.lit(0)).cast("double")
    jump = stages.save(single.join(ids, F.col("parent") == F.col("known")).select(
        F.col("id").alias("from"), F.col("parent").alias("to"), score.alias("passed")), "parents")
    reached = single.join(jump, F.col("id") == F.col("to"), "left_anti").select(
        F.col("id").alias("path"), "id", F.lit(0).alias("back"))
    # jumps[k] leads from a message to the one 2 ** k replies up; ``passed`` is
    # the score total on the way, without that of the message reached
    count, jumps = single.count(), []
    while not jump.isEmpty():
        if 1 << len(jumps) > count:  # only a circle goes on for so long
            reached = reached.join(jump, F.col("path") == F.col("from"), "left_anti")
            break
        jumps.append(jump)
        on = jump.select(F.col("from").alias("via"), F.col("to").alias("end"),
                         F.col("passed").alias("further"))
        jump = stages.save(jump.join(on, F.col("to") == F.col("via")).select(
            "from", F.col("end").alias("to"), (F.col("passed") + F.col("further")).alias("passed")),
            "jumps")
    if best is not None:
        order = Window.partitionBy("tree").orderBy(F.desc("total"), "path")
        reached = _path_totals(reached, jumps, single.select("id", "message.tree", score.alias(
            "own"))).withColumn("rank", F.row_number().over(order)).where(
                F.col("rank") <= best).select("path", F.col("path").alias("id"),
                                              F.lit(0).alias("back"))
    for k, jump in enumerate(jumps):
        reached = stages.save(reached, "reached")
        reached = reached.unionByName(reached.join(jump, F.col("id") == F.col("from")).select(
            "path", F.col("to").alias("id"), (F.col("back") + (1 << k)).alias("back")))
    paths = reached.join(single, "id")
    length = paths.groupBy("path").agg(F.max("back").alias("last"))
    return paths.join(length, "path").select(
        "path", "id", "parent", "message.*", (F.col("last") - F.col("back")).alias("turn"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One formatted text for each ``path`` of ``turns`` (path, turn, role,
    text): formatted, and loss_spans, the (start, length) in characters of
    each assistant text in it.  Null roles and texts count as empty."""
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit("<|"), escape(role, role=True), F.lit("|>"))
    body = escape(F.coalesce("text", F.lit("")))
    rows = turns.select("path", F.struct(
        "turn", head.alias("head"), body.alias("body"), (role == LEARNT).alias("learnt"))
        .alias("t"))
    listed = rows.groupBy("path").agg(F.sort_array(F.collect_list("t")).alias("t"))
    text = F.array_join(F.transform("t", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    spans = F.aggregate(
        "t", F.struct(F.lit(0).alias("at"), F.array().cast(
            "array<struct<start:int,length:int>>").alias("spans")),
        lambda done, t: F.struct(
            (done["at"] + F.length(t["head"]) + F.length(t["body"]) + len(END)).alias("at"),
            F.when(t["learnt"], F.concat(done["spans"], F.array(F.struct(
                (done["at"] + F.length(t["head"])).alias("start"),
                F.length(t["body"]).alias("length"))))).otherwise(done["spans"]).alias("spans")),
        lambda done: done["spans"])
    return listed.select("path", text.alias("formatted"), spans.alias("loss_spans"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted texts back: path, turns (role and text in order) and
    loss_text, all text under the loss spans."""
    marked = F.split("formatted", r"<\|end\|>", -1)
    turns = F.transform(F.slice(marked, 1, F.size(marked) - 1), lambda m: F.struct(
        unescape(F.substring(m, F.lit(3), F.instr(m, F.lit("|>")) - 3)).alias("role"),
        unescape(F.substring(m, F.instr(m, F.lit("|>")) + 2, F.length(m))).alias("text")))
    learnt = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), s["start"] + 1, s["length"]))), "")
    return formatted.select("path", turns.alias("turns"), learnt.alias("loss_text"),
                            F.length("formatted").alias("formatted_chars"))
