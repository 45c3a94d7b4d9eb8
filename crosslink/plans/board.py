"""Board venue: flattening events into markets, the active-market table and per-title prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosslink.functions.time import iso_millis_text, parse_instant
from crosslink.operators.relational import first_per_group

MARKET_FIELDS = [
    "status", "rules_primary", "yes_sub_title", "expiration_time", "expected_expiration_time",
    "yes_bid_dollars", "yes_ask_dollars", "no_bid_dollars", "no_ask_dollars", "volume",
]
PRICE_FIELDS = ["yes_bid_dollars", "yes_ask_dollars", "no_bid_dollars", "no_ask_dollars"]
ACTIVE_COLUMNS = [
    "feed_pos", "market_pos", "title", "rules_primary", "category", "status",
    "expected_expiration_time", "event_ticker", "event_ticker2", "yes_sub_title",
    *PRICE_FIELDS, "expiration_time", "volume",
]
ACTIVE_STATUS = "active"


def flatten_markets(events: DataFrame, order: tuple[str, ...] = ("feed_pos",), parent: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of ``markets``, with its 0-based ``market_pos`` and parent fields.

    Null or empty lists give no rows (``posexplode``, not the outer form). ``order`` columns
    (the event's feed position) and ``parent`` columns are carried through.
    """
    exploded = events.select(
        *order, *parent, "title", "event_ticker", "category",
        F.posexplode("markets").alias("market_pos", "m"),
    )
    return exploded.select(
        *order, "market_pos", *parent, "title", "event_ticker", "category",
        F.col("m.ticker").alias("event_ticker2"),
        *[F.col(f"m.{name}").alias(name) for name in MARKET_FIELDS],
    )


def parse_expirations(markets: DataFrame) -> DataFrame:
    """Replace both expiration strings by UTC timestamps (unreadable values become null)."""
    return markets.withColumn("expiration_time", parse_instant("expiration_time")).withColumn(
        "expected_expiration_time", parse_instant("expected_expiration_time")
    )


def active_markets(markets: DataFrame) -> DataFrame:
    """Markets whose own status is exactly 'active', with parsed expiration times."""
    return parse_expirations(markets.where(F.col("status") == ACTIVE_STATUS))


def board_active_markets(events: DataFrame) -> DataFrame:
    """The active-market table of a board snapshot, in the saved column order."""
    return active_markets(flatten_markets(events)).select(*ACTIVE_COLUMNS)


def expiration_parse(events: DataFrame) -> DataFrame:
    flat = flatten_markets(events)
    return flat.select(
        "feed_pos", "market_pos",
        F.col("expiration_time").alias("expiration_raw"),
        F.col("expected_expiration_time").alias("expected_raw"),
        parse_instant("expiration_time").alias("expiration_time"),
        parse_instant("expected_expiration_time").alias("expected_expiration_time"),
    )


def iso_time_text(active: DataFrame) -> DataFrame:
    return active.select(
        "feed_pos", "market_pos",
        iso_millis_text("expiration_time").alias("expiration_text"),
        iso_millis_text("expected_expiration_time").alias("expected_text"),
    )


PRICE_COLUMNS = [
    "kalshi_title", "kalshi_category", "kalshi_market_id", "kalshi_expiration_time",
    "kalshi_yes_bid_dollars", "kalshi_yes_ask_dollars", "kalshi_no_bid_dollars", "kalshi_no_ask_dollars",
]


def first_price_per_title(active: DataFrame, order: tuple[str, ...] = ("feed_pos", "market_pos")) -> DataFrame:
    """Per distinct event title (null is one group), the prices of its first active market in feed order."""
    picked = first_per_group(
        active, ["title"], [F.col(c) for c in order],
        ["category", "event_ticker", "expiration_time", *PRICE_FIELDS],
    )
    return picked.select(
        F.col("title").alias("kalshi_title"),
        F.col("category").alias("kalshi_category"),
        F.col("event_ticker").alias("kalshi_market_id"),
        F.col("expiration_time").alias("kalshi_expiration_time"),
        *[F.col(p).alias(f"kalshi_{p}") for p in PRICE_FIELDS],
    )


def event_dedup(events: DataFrame) -> DataFrame:
    """Collapse events that are copies in every column but ``feed_pos``; keep the first position."""
    content = [c for c in events.columns if c != "feed_pos"]
    return events.groupBy(*content).agg(
        F.min("feed_pos").alias("feed_pos"), F.count(F.lit(1)).alias("n_copies")
    ).select("feed_pos", "event_ticker", "n_copies")


# Reference SQL (DuckDB) for collapsing copied board events, used to test event_dedup.
EVENT_DEDUP_SQL = """
SELECT min(feed_pos) AS feed_pos, event_ticker, count(*) AS n_copies
FROM board_events
GROUP BY event_ticker, series_ticker, title, sub_title, category, mutually_exclusive, markets
"""
