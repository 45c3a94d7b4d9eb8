"""Conversations put in reply order by what their messages quote.

Replies often repeat what they answer, with a ``>`` before each line and one more for each
earlier quotation. Quoted lines, and whole paragraphs as mail programs wrap lines anew, are
hashed after normalization and joined to the messages that wrote them; a message answers the one that most of its outermost quotation comes from. Without
their quotations the messages then form trees of replies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosslink.llm.arrays import let
from crosslink.session import durable

MARKS = r"^(?:[ \t]*>)+"


def quoted_lines(text: Column) -> Column:
    """The lines of a text as structs of level (how often quoted, 0 for own lines) and line without marks."""
    marks = lambda line: F.regexp_extract(line, MARKS, 0)
    level = lambda line: F.length(F.regexp_replace(marks(line), "[^>]", ""))
    own = lambda line: F.when(level(line) > 0, F.regexp_replace(line, MARKS + " ?", "")).otherwise(line)
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n"), lambda line: F.struct(level(line).alias("level"), own(line).alias("line")))


def _paragraphs(lines: Column) -> Column:
    """Neighbouring lines of one level joined into one; a blank line ends a paragraph."""
    level = lambda i: F.when(F.trim(F.get(lines, i)["line"]) == "", -1).otherwise(F.get(lines, i)["level"])
    starts = F.filter(F.transform(lines, lambda _, i: i), lambda i: (i == 0) | (level(i) != level(i - 1)))

    def join(begin: Column, end: Column) -> Column:
        inside = F.slice(lines, begin + 1, end - begin)
        return F.struct(F.get(lines, begin)["level"].alias("level"), F.array_join(F.transform(inside, lambda l: l["line"]), "").alias("line"))

    return let(starts, lambda s: F.transform(s, lambda begin, k: join(begin, F.coalesce(F.get(s, k + 1), F.size(lines)))))


def _passage(line: Column) -> Column:
    """A line's hash, without regard to case and white space."""
    return F.xxhash64(F.lower(F.regexp_replace(line, r"\s+", "")))


def link_replies(messages: DataFrame, thread_col: str = "conv_id", order_col: str = "turn", text_col: str = "text") -> DataFrame:
    """Link replies to what they quote: a row for each input row.

    Columns: the thread and order columns, ``parent`` (the order of the answered message, null
    if nothing earlier in the thread is quoted), ``root`` and ``depth`` (where the chain of
    replies starts and how far away that is) and ``text`` without quotations. Sorting by thread,
    root, depth and order gives each conversation with every message after the one it answers; see
    :func:`in_reply_order`.

    A line or paragraph that several earlier messages wrote belongs to the latest of them, and of
    messages quoted equally the latest is the parent. Rows with the same thread and order are versions of one message.
    Rows without a thread or order are linked to nothing and are their own root. A null text is
    read as empty, an empty table gives an empty result, and further columns are left out.
    """
    lines = messages.select(messages[thread_col].alias("thread"), messages[order_col].alias("at"), quoted_lines(messages[text_col]).alias("lines"))
    each = lines.where("thread is not null and at is not null").select("thread", "at", F.explode(F.concat("lines", _paragraphs(F.col("lines")))).alias("l")).where(F.trim("l.line") != "")
    each = each.select("thread", "at", F.col("l.level").alias("level"), _passage(F.col("l.line")).alias("passage"))
    said = each.groupBy("thread", "at", "passage").agg(F.min(F.when(F.col("level") > 0, F.col("level"))).alias("quoted"), F.min("level").alias("level"))
    # Each message that wrote a passage comes after those that quote it at the same place in the order.
    turns = said.select("thread", "passage", "at", F.explode(F.array_compact(F.array(F.when(F.col("quoted") > 0, F.col("quoted")), F.when(F.col("level") == 0, 0)))).alias("level"))
    earlier = Window.partitionBy("thread", "passage").orderBy("at", F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
    outermost = turns.withColumn("source", F.max(F.when(F.col("level") == 0, F.col("at"))).over(earlier)).where("level > 0 and source is not null")
    votes = outermost.groupBy("thread", "at", "source").agg(F.min("level").alias("level"), F.count("*").alias("n"))
    parents = votes.groupBy("thread", "at").agg(F.max_by("source", F.struct(-F.col("level"), "n", "source")).alias("parent"))
    # Every round doubles how far each message has followed its chain, so long chains take few rounds.
    chains = durable(parents.select("thread", "at", "parent", F.col("parent").alias("root"), F.lit(1).alias("depth")))
    while True:
        ahead = chains.select("thread", F.col("at").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        if chains.join(ahead, ["thread", "root"], "left_semi").isEmpty():
            break
        chains = durable(
            chains.join(ahead, ["thread", "root"], "left").select(
                "thread", "at", "parent", F.coalesce("next", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")
            )
        )
    own = F.array_join(F.transform(F.filter("lines", lambda l: l["level"] == 0), lambda l: l["line"]), "\n")
    return lines.select("thread", "at", F.trim(own).alias("text")).join(chains, ["thread", "at"], "left").select(
        F.col("thread").alias(thread_col), F.col("at").alias(order_col), "parent", F.coalesce("root", "at").alias("root"), F.coalesce("depth", F.lit(0)).alias("depth"), "text"
    )


def in_reply_order(linked: DataFrame, thread_col: str = "conv_id", order_col: str = "turn") -> DataFrame:
    """Conversations from what :func:`link_replies` found, each message after the one it answers."""
    return linked.orderBy(thread_col, "root", "depth", order_col)
