"""Chat formatting of reply trees.

Messages point to the message they answer. Self-joins that double the distance at every turn list each path from a
root to a leaf; the best branches of every tree are kept and each is written as one conversation. The text marks turns
with ``<turn>`` and ``</turn>``; a control string inside a message gets a backslash after its ``<``, which reading back
takes away again. Everything runs in Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import materialize

OPEN, CLOSE = "<turn>", "</turn>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def paths(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """All root-to-leaf paths: a row (``tree_id``, ``leaf``, ``distance`` from the leaf, ``message_id``) per message.

    ``messages`` has ``tree_id``, ``message_id`` (unique in its tree) and ``parent_id``. A message whose parent is null
    or missing is a root. Messages that answer each other in a circle have no root and are left out.
    """
    nodes = messages.select("tree_id", "message_id")
    known = nodes.withColumnRenamed("message_id", "above")
    jumps = (messages.select("tree_id", "message_id", F.col("parent_id").alias("above"))
             .join(known, ["tree_id", "above"]).select("tree_id", "message_id", "above"))
    roots = nodes.join(jumps, ["tree_id", "message_id"], "left_anti")
    leaves = nodes.join(jumps.select("tree_id", F.col("above").alias("message_id")), ["tree_id", "message_id"], "left_anti")
    found = leaves.select("tree_id", F.col("message_id").alias("leaf"), F.lit(0).cast("long").alias("distance"), "message_id")
    largest = nodes.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 1
    step = 1
    while step < largest:
        jumps = materialize(spark, jumps, "tree-jumps")
        if jumps.isEmpty():
            break
        further = found.join(jumps, ["tree_id", "message_id"]).select(
            "tree_id", "leaf", (F.col("distance") + step).alias("distance"), F.col("above").alias("message_id"))
        found = materialize(spark, found.union(further), "tree-paths")
        upper = jumps.select("tree_id", F.col("message_id").alias("above"), F.col("above").alias("next"))
        jumps = jumps.join(upper, ["tree_id", "above"]).select("tree_id", "message_id", F.col("next").alias("above"))
        step *= 2
    rooted = found.join(roots, ["tree_id", "message_id"], "left_semi").select("tree_id", "leaf")
    return found.join(rooted, ["tree_id", "leaf"], "left_semi")


def format_trees(spark: SparkSession, messages: DataFrame, branches: int = 1, trained_role: str = "assistant") -> DataFrame:
    """One row per chosen branch: ``tree_id``, ``leaf``, ``score``, ``formatted`` and ``loss_spans``.

    ``messages`` also has ``role``, ``text`` and ``score``; nulls count as empty and as 0. Branches rank by the mean
    score of their messages, the smaller leaf first among equals, and ``branches`` of each tree are kept. ``loss_spans``
    are the places (first character from 1, length) of the texts of ``trained_role``.
    """
    content = messages.select(
        "tree_id", "message_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("score", F.lit(0)).cast("double").alias("score"))
    found = paths(spark, messages)
    ranked = (found.join(content.select("tree_id", "message_id", "score"), ["tree_id", "message_id"])
              .groupBy("tree_id", "leaf").agg(F.avg("score").alias("score"))
              .withColumn("rank", F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf")))
              .where(F.col("rank") <= branches).drop("rank"))
    name = F.replace(F.replace("role", F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    head = F.concat(F.lit(OPEN), escape(name), F.lit("\n"))
    turns = (found.join(ranked, ["tree_id", "leaf"]).join(content.drop("score"), ["tree_id", "message_id"])
             .withColumn("head", head).withColumn("body", escape(F.col("text")))
             .withColumn("turn", F.concat("head", "body", F.lit(CLOSE))))
    before = Window.partitionBy("tree_id", "leaf").orderBy(F.desc("distance")).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.length("head") + 1
    span = F.when(F.col("role") == trained_role, F.struct(start.alias("start"), F.length("body").alias("length")))
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("distance")).alias("at"), "turn", "span")))
    return (turns.withColumn("span", span).groupBy("tree_id", "leaf", "score").agg(ordered.alias("turns"))
            .select("tree_id", "leaf", "score", F.array_join("turns.turn", "").alias("formatted"),
                    F.array_compact("turns.span").alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The (``role``, ``text``) turns of a formatted conversation, unescaped."""
    def turn(part: Column) -> Column:
        line = F.instr(part, "\n")
        role = unescape(part.substr(F.lit(len(OPEN) + 1), line - len(OPEN) - 1))
        role = F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
        return F.struct(role.alias("role"), unescape(part.substr(line + 1, F.length(part))).alias("text"))
    return F.transform(F.filter(F.split(formatted, CLOSE), lambda p: p != ""), turn)


def read_loss(formatted: Column, loss_spans: Column) -> Column:
    """The text under the loss mask, unescaped."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(formatted.substr(s["start"].cast("int"), s["length"]))), "")
