"""Linking active board markets to open listing events and the snapshot link table.

The semantics of the link table are kept on purpose, as the published snapshots define them:

* a market's winner is reduced to its title and joined back on that title, so every open
  listing event sharing the winner's exact title (nulls equal) and holding markets gives a
  row (title fan-out);
* the ``kalshi_*`` columns come from the first active market in feed order with the same
  event title, not necessarily the market that was matched;
* only the first market of each listing event is used, and events without markets are
  dropped after matching, never replaced by a runner-up.

``link_by_id`` is the stricter variant that joins on the winning id instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosslink.functions.order import feed_order_columns
from crosslink.functions.text import match_text
from crosslink.operators.encoders import with_hashed_vectors
from crosslink.operators.similarity import nearest
from crosslink.operators.vectors import usable_vectors
from crosslink.plans.board import PRICE_FIELDS, board_active_markets, first_price_per_title
from crosslink.plans.listing import FIRST_MARKET_FIELDS, open_events
from crosslink.session import durable

AddVectors = Callable[[DataFrame], DataFrame]

LINK_COLUMNS = [
    "kalshi_title", "matched_polymarket", "poly_endDate", "poly_question", "poly_outcomePrices",
    "poly_lastTradePrice", "poly_bestBid", "poly_bestAsk", "poly_volume", "poly_market_id",
    "kalshi_category", "kalshi_market_id", "kalshi_expiration_time",
    "kalshi_yes_bid_dollars", "kalshi_yes_ask_dollars", "kalshi_no_bid_dollars", "kalshi_no_ask_dollars",
]
POLY_COLUMNS = LINK_COLUMNS[2:10]
# Declared types of the link table, in column order.
LINK_SCHEMA = (
    "kalshi_title string, matched_polymarket string, poly_endDate string, poly_question string, "
    "poly_outcomePrices string, poly_lastTradePrice double, poly_bestBid double, poly_bestAsk double, "
    "poly_volume string, poly_market_id string, kalshi_category string, kalshi_market_id string, "
    "kalshi_expiration_time timestamp, kalshi_yes_bid_dollars string, kalshi_yes_ask_dollars string, "
    "kalshi_no_bid_dollars string, kalshi_no_ask_dollars string"
)


def candidate_vectors(open_rows: DataFrame, listing_vectors: DataFrame) -> DataFrame:
    """Distinct open listing ids with their usable vector: (id, v)."""
    ids = open_rows.select("id").where(F.col("id").isNotNull()).distinct()
    return ids.join(usable_vectors(listing_vectors, "id").select("id", "v"), "id")


def query_vectors(active: DataFrame, market_vectors: DataFrame) -> DataFrame:
    """Distinct active market tickers with their usable vector: (ticker, v)."""
    tickers = active.select(F.col("event_ticker2").alias("ticker")).where(F.col("ticker").isNotNull()).distinct()
    return tickers.join(usable_vectors(market_vectors, "ticker").select("ticker", "v"), "ticker")


def nearest_events(queries: DataFrame, candidates: DataFrame, **options) -> DataFrame:
    """Winner per ticker: (ticker, winner_id, score); equal scores go to the id first in feed order.

    The scoring is the costly step and the winners are read several times downstream (the
    link joins them by ticker and by title), so they are checkpointed once: one small row
    per market, and the similarity work is never repeated.
    """
    found = nearest(
        queries, candidates, query_key="ticker", candidate_key="id",
        tie_order=feed_order_columns("id"), **options,
    )
    return durable(found.select("ticker", F.col("winner").alias("winner_id"), "score"))


def nearest_listing_event(listing_events, board_events, listing_vectors, market_vectors, **options) -> DataFrame:
    active = board_active_markets(board_events)
    return nearest_events(
        query_vectors(active, market_vectors),
        candidate_vectors(open_events(listing_events), listing_vectors),
        **options,
    )


def poly_rows(open_rows: DataFrame) -> DataFrame:
    """Open listing rows holding markets, with the first market's fields as ``poly_*``."""
    m = F.get(F.col("markets"), 0)
    return open_rows.where(F.size("markets") > 0).select(
        F.col("title").alias("_ptitle"),
        F.col("endDate").alias("poly_endDate"),
        m.getField("question").alias("poly_question"),
        m.getField("outcomePrices").alias("poly_outcomePrices"),
        m.getField("lastTradePrice").alias("poly_lastTradePrice"),
        m.getField("bestBid").alias("poly_bestBid"),
        m.getField("bestAsk").alias("poly_bestAsk"),
        m.getField("volume").alias("poly_volume"),
        m.getField("id").alias("poly_market_id"),
    )


def winner_titles(winner_ids: DataFrame, open_rows: DataFrame) -> DataFrame:
    """Distinct (winner_id, title) over the winners' open rows; a null title is a value."""
    w = winner_ids.select("winner_id").distinct()
    titles = open_rows.select(F.col("id").alias("winner_id"), F.col("title").alias("matched_polymarket"))
    return w.join(titles, "winner_id").distinct()


def title_rows(winner_ids: DataFrame, open_rows: DataFrame) -> DataFrame:
    """Per winner id, every open row with markets that shares one of its titles (nulls equal)."""
    titles = winner_titles(winner_ids, open_rows)
    rows = poly_rows(open_rows)
    joined = titles.join(rows, titles["matched_polymarket"].eqNullSafe(rows["_ptitle"]))
    return joined.drop("_ptitle")


def link_rows(query_rows: DataFrame, winners: DataFrame, open_rows: DataFrame, prices: DataFrame, key: str) -> DataFrame:
    """The 17-column link table.

    ``query_rows`` are the active market rows taking part (with ``key`` and ``title``),
    ``winners`` map ``key`` to ``winner_id``, ``prices`` is the first-price-per-title table.
    Join order keeps the fan-out last: market rows meet their (one-row) prices and winner
    first; only then are they expanded to the rows sharing the winner's title. A winner
    chosen by a whole hot series is a skewed key there, which adaptive skew-join splitting
    handles without salting the result away.
    """
    q = query_rows.select(F.col(key).alias("_qkey"), F.col("title").alias("kalshi_title"))
    q = q.join(winners.select(F.col(key).alias("_qkey"), "winner_id"), "_qkey")
    q = q.join(prices.withColumnRenamed("kalshi_title", "_pt"), q["kalshi_title"].eqNullSafe(F.col("_pt")), "left").drop("_pt")
    expanded = q.join(title_rows(winners, open_rows), "winner_id")
    return expanded.select(*LINK_COLUMNS)


def link_by_vectors(active: DataFrame, opened: DataFrame, listing_vectors: DataFrame, market_vectors: DataFrame,
                    order: tuple[str, ...] = ("feed_pos", "market_pos"), **options) -> DataFrame:
    """The link table from stored vectors; ``order`` names the active rows' feed-order columns."""
    winners = nearest_events(query_vectors(active, market_vectors), candidate_vectors(opened, listing_vectors), **options)
    rows = active.select(F.col("event_ticker2").alias("ticker"), "title")
    return link_rows(rows, winners, opened, first_price_per_title(active, order), "ticker")


def snapshot_link(listing_events, board_events, listing_vectors, market_vectors, **options) -> DataFrame:
    return link_by_vectors(board_active_markets(board_events), open_events(listing_events), listing_vectors, market_vectors, **options)


def link_by_id(active: DataFrame, winners: DataFrame, open_rows: DataFrame) -> DataFrame:
    """Each market joined to its winner's own rows only; each market keeps its own prices."""
    m = F.get(F.col("markets"), 0)
    own = open_rows.where(F.size("markets") > 0).select(
        F.col("id").alias("winner_id"),
        F.col("title").alias("matched_polymarket"),
        F.col("endDate").alias("poly_endDate"),
        *[m.getField(f).alias(f"poly_{f}") for f in FIRST_MARKET_FIELDS],
        m.getField("id").alias("poly_market_id"),
    )
    markets = active.select(
        F.col("event_ticker2").alias("ticker"),
        F.col("title").alias("kalshi_title"),
        F.col("category").alias("kalshi_category"),
        F.col("event_ticker").alias("kalshi_market_id"),
        F.col("expiration_time").alias("kalshi_expiration_time"),
        *[F.col(p).alias(f"kalshi_{p}") for p in PRICE_FIELDS],
    )
    joined = markets.join(winners, "ticker").join(own, "winner_id")
    return joined.select(F.col("ticker").alias("event_ticker2"), "winner_id", "score", *LINK_COLUMNS).distinct()


def snapshot_link_by_id(listing_events, board_events, listing_vectors, market_vectors, **options) -> DataFrame:
    active = board_active_markets(board_events)
    opened = open_events(listing_events)
    winners = nearest_events(query_vectors(active, market_vectors), candidate_vectors(opened, listing_vectors), **options)
    return link_by_id(active, winners, opened)


# ---------------------------------------------------------------- links by encoded texts


def nearest_by_text(active: DataFrame, opened: DataFrame, add_vectors: AddVectors = with_hashed_vectors, **options) -> DataFrame:
    """Winner per distinct query match text, by encoded texts: (text, winner_id, score).

    ``add_vectors`` adds the vector ``v`` of a row's ``text``. Candidates are distinct (id, text)
    pairs; an id with several texts counts with its best-scoring one.
    """
    queries = add_vectors(active.select(match_text("title", "rules_primary").alias("text")).distinct())
    texts = opened.select("id", match_text("title", "description").alias("text")).where(F.col("id").isNotNull()).distinct()
    found = nearest(queries, add_vectors(texts).select("id", "v"), query_key="text", candidate_key="id", tie_order=feed_order_columns("id"), **options)
    return durable(found.select("text", F.col("winner").alias("winner_id"), "score"))


def nearest_listing_event_hashed(listing_events, board_events, **options) -> DataFrame:
    active = board_active_markets(board_events)
    winners = nearest_by_text(active, open_events(listing_events), **options)
    rows = active.select("feed_pos", "market_pos", "event_ticker2", match_text("title", "rules_primary").alias("text"))
    return rows.join(winners, "text").select("feed_pos", "market_pos", "event_ticker2", "winner_id", "score")


def link_by_text(active: DataFrame, opened: DataFrame, add_vectors: AddVectors = with_hashed_vectors,
                 order: tuple[str, ...] = ("feed_pos", "market_pos"), **options) -> DataFrame:
    """The link table with both sides' match texts encoded; ``order`` is feed order."""
    winners = nearest_by_text(active, opened, add_vectors, **options)
    rows = active.select(match_text("title", "rules_primary").alias("text"), "title")
    return link_rows(rows, winners, opened, first_price_per_title(active, order), "text")


def snapshot_link_by_text(listing_events, board_events, add_vectors: AddVectors = with_hashed_vectors, **options) -> DataFrame:
    return link_by_text(board_active_markets(board_events), open_events(listing_events), add_vectors, **options)


# ---------------------------------------------------------------- intermediate views


def gather_matches(active: DataFrame, winners: DataFrame, opened: DataFrame) -> DataFrame:
    rows = active.select("feed_pos", "market_pos", F.col("event_ticker2").alias("ticker"), F.col("title").alias("kalshi_title"))
    titled = rows.join(winners.select("ticker", "winner_id"), "ticker").join(winner_titles(winners, opened), "winner_id")
    return titled.select("feed_pos", "market_pos", "kalshi_title", "matched_polymarket")


def title_fanout(winners: DataFrame, opened: DataFrame) -> DataFrame:
    titles = winner_titles(winners, opened)
    rows = opened.select(
        F.col("id").alias("joined_id"), F.col("title").alias("_jt"), "endDate",
        F.when(F.col("markets").isNull(), F.lit(None).cast("int")).otherwise(F.size("markets")).alias("n_markets"),
    )
    by_title = titles.join(rows, titles["matched_polymarket"].eqNullSafe(rows["_jt"]))
    return winners.select("ticker", "winner_id").join(by_title, "winner_id").select(
        "ticker", "winner_id", "joined_id", "endDate", "n_markets"
    )


def link_fanout_stats(active: DataFrame, winners: DataFrame, opened: DataFrame) -> DataFrame:
    """Per market of the link: distinct winner titles, link rows produced and distinct events."""
    titles = winner_titles(winners, opened)
    n_titles = titles.groupBy("winner_id").agg(
        (F.count_distinct("matched_polymarket") + F.max(F.col("matched_polymarket").isNull().cast("int"))).alias("n_titles")
    )
    with_rows = titles.join(
        opened.where(F.size("markets") > 0).select(F.col("id").alias("_rid"), F.col("title").alias("_rt")),
        titles["matched_polymarket"].eqNullSafe(F.col("_rt")),
    )
    per_winner = with_rows.groupBy("winner_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("_rid").alias("n_events")
    )
    stats = n_titles.join(per_winner, "winner_id", "left").select(
        "winner_id", "n_titles",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.coalesce("n_events", F.lit(0)).alias("n_events"),
    )
    markets = active.select("feed_pos", "market_pos", F.col("event_ticker2").alias("ticker")).distinct()
    return markets.join(winners.select("ticker", "winner_id"), "ticker").join(stats, "winner_id").select(
        "feed_pos", "market_pos", "n_titles", "n_rows", "n_events"
    )
