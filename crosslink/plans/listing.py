"""Listing venue: open events, the slim snapshot columns, first market and market unnesting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosslink.functions import jsonvals as J
from crosslink.functions.order import feed_order_columns
from crosslink.operators.relational import dense_rank_global
from crosslink.sources.snapshots import select_existing

SLIM_COLUMNS = [
    "id", "title", "description", "endDate", "startDate", "volume", "liquidity",
    "active", "closed", "category", "tags",
]
FIRST_MARKET_FIELDS = ["question", "outcomePrices", "lastTradePrice", "bestBid", "bestAsk", "volume"]


def open_events(events: DataFrame) -> DataFrame:
    """Events whose ``closed`` is exactly false (true and null are dropped)."""
    return events.where(F.col("closed") == F.lit(False))


def open_slim(events: DataFrame) -> DataFrame:
    return select_existing(open_events(events), SLIM_COLUMNS)


def first_market(events: DataFrame) -> DataFrame:
    """Open events with a non-empty markets list, with element 0's quote fields lifted."""
    m = F.get(F.col("markets"), 0)
    return open_events(events).where(F.size("markets") > 0).select(
        "id", "title", "endDate",
        m.getField("id").alias("market_id"),
        *[m.getField(f).alias(f) for f in FIRST_MARKET_FIELDS],
    )


def _price(prices_json, index: int):
    return J.as_double(F.variant_get(F.try_parse_json(prices_json), f"$[{index}]", "variant"))


def market_flatten(events: DataFrame) -> DataFrame:
    """Every market of every open event, with outcome prices parsed from their JSON text."""
    exploded = open_events(events).select("id", "title", F.posexplode("markets").alias("market_pos", "m"))
    prices = F.col("m.outcomePrices")
    is_array = J.kind(F.try_parse_json(prices)) == "array"
    return exploded.select(
        "id", "title", "market_pos",
        F.col("m.id").alias("market_id"),
        F.col("m.question").alias("question"),
        F.when(is_array, _price(prices, 0)).alias("yes_price"),
        F.when(is_array, _price(prices, 1)).alias("no_price"),
        F.col("m.lastTradePrice").alias("lastTradePrice"),
        F.col("m.bestBid").alias("bestBid"),
        F.col("m.bestAsk").alias("bestAsk"),
        J.text_number(F.col("m.volume")).alias("volume"),
    )


def nested_json(events: DataFrame) -> DataFrame:
    opened = open_events(events)
    return opened.select(
        "id",
        F.to_json("tags", {"ignoreNullFields": "false"}).alias("tags_json"),
        F.to_json("markets", {"ignoreNullFields": "false"}).alias("markets_json"),
    )


def feed_rank(events: DataFrame) -> DataFrame:
    """Each distinct id's position in feed order (numeric ids largest first, then the rest)."""
    ids = events.select("id").distinct().select("id", *feed_order_columns("id"))
    ranked = dense_rank_global(ids, [F.col("_t0"), F.col("_t1"), F.col("_t2")], "feed_rank")
    return ranked.select("id", "feed_rank")


def event_versions(events: DataFrame) -> DataFrame:
    """Ids held by more than one row: row count, distinct whole rows and distinct volumes."""
    whole = F.struct(*[F.col(f"`{c}`") for c in events.columns])
    return (
        events.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(whole).alias("n_versions"),
            F.sort_array(F.collect_set("volume")).alias("volumes"),
        )
        .where(F.col("n_rows") > 1)
    )


# Reference SQL (DuckDB) for the slim open-event table, used to test open_slim.
OPEN_SLIM_SQL = """
SELECT id, title, description, endDate, startDate, volume, liquidity, active, closed, category, tags
FROM listing_events
WHERE closed = false
"""


# Reference SQL (DuckDB) for the first-market table, used to test first_market.
FIRST_MARKET_SQL = """
SELECT id, title, endDate,
       markets[1].id AS market_id, markets[1].question AS question, markets[1].outcomePrices AS outcomePrices,
       markets[1].lastTradePrice AS lastTradePrice, markets[1].bestBid AS bestBid, markets[1].bestAsk AS bestAsk,
       markets[1].volume AS volume
FROM listing_events
WHERE closed = false AND len(markets) > 0
"""
