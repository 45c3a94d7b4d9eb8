"""What buying opposite sides of a linked market costs on the two venues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosslink.functions.jsonvals import text_number
from crosslink.functions.text import match_text
from crosslink.operators.similarity import cosine
from crosslink.plans.link import AddVectors
from crosslink.session import durable

SCORES_TIE = 1e-9
OPTION_ORDER = ("option_id", "question", "bestAsk", "bestBid")


def _finite(price: Column) -> Column:
    return F.when(~F.isnan(price) & (F.abs(price) < float("inf")), price)


def option_price_gaps(active: DataFrame, winners: DataFrame, opened: DataFrame, add_vectors: AddVectors) -> DataFrame:
    """For each linked active market, the option of its winning event that reads most like it.

    A market's title and choice are compared with the options' questions by ``add_vectors``.
    The two costs buy one side here and the other side there; what is left of 1 after the
    cheaper way is the edge. Scores are found once for each different text and winner.
    """
    asked = durable(active.join(winners.select(F.col("ticker").alias("event_ticker2"), "winner_id"), "event_ticker2").select(
        "feed_pos", "market_pos", "event_ticker2", "winner_id", match_text("title", "yes_sub_title").alias("text"), "no_ask_dollars", "yes_ask_dollars"
    ))
    markets = opened.select(F.col("id").alias("winner_id"), F.explode("markets").alias("m"))
    options = markets.select("winner_id", F.col("m.id").alias("option_id"), "m.question", "m.bestAsk", "m.bestBid").distinct()
    options = durable(options.join(asked.select("winner_id").distinct(), "winner_id").withColumn("text", F.coalesce("question", F.lit(""))))
    vectors = add_vectors(asked.select("text").union(options.select("text")).distinct())
    left = asked.select("winner_id", "text").distinct().join(vectors.withColumnRenamed("v", "v_market"), "text")
    scored = left.join(options.join(vectors, "text").drop("text"), "winner_id").withColumn("score", cosine("v_market", "v")).drop("v", "v_market")
    top = F.max("score").over(Window.partitionBy("winner_id", "text"))
    order = F.struct(*[part for name in OPTION_ORDER for part in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))])
    best = (
        scored.withColumn("top", top).where(F.col("score") >= F.col("top") - SCORES_TIE)
        .groupBy("winner_id", "text").agg(F.min_by(F.struct(*OPTION_ORDER, "score"), order).alias("o"))
    )
    listing_yes = _finite(F.col("o.bestAsk")) + _finite(text_number(F.col("no_ask_dollars")))
    board_yes = _finite(text_number(F.col("yes_ask_dollars"))) + 1 - _finite(F.col("o.bestBid"))
    return asked.join(best, ["winner_id", "text"]).select(
        "feed_pos", "market_pos", "event_ticker2", "winner_id", "o.option_id", "o.question", F.col("o.score").alias("option_score"),
        F.round(listing_yes, 6).alias("listing_yes_cost"), F.round(board_yes, 6).alias("board_yes_cost"),
        F.round(1 - F.least(listing_yes, board_yes), 6).alias("edge"),
    )


def category_fill(active: DataFrame, winners: DataFrame, opened: DataFrame) -> DataFrame:
    """A category for each open listing event: its own, else the one most linked markets have.

    Each different market and category is one vote; ties go to the smaller category.
    """
    own = opened.where("id is not null").groupBy("id").agg(F.min("category").alias("own"))
    markets = active.where("category is not null").select(F.col("event_ticker2").alias("ticker"), "category").distinct()
    votes = markets.join(winners, "ticker").groupBy(F.col("winner_id").alias("id"), F.col("category").alias("voted")).agg(F.count("*").alias("n"))
    chosen = votes.groupBy("id").agg(F.min(F.struct((-F.col("n")).alias("less"), "voted")).alias("c"))
    linked = F.col("own").isNull() & F.col("c").isNotNull()
    return own.join(chosen, "id", "left").select(
        "id", F.coalesce("own", "c.voted").alias("category"),
        F.when(F.col("own").isNotNull(), "own").when(linked, "linked").otherwise("none").alias("source"),
        F.when(linked, -F.col("c.less")).otherwise(0).alias("votes"),
    )
