"""Streaming stores: the usable-vector store and the link of a board event stream.

Both keep a small stored table current with an order-free merge, so replays and
out-of-order arrivals leave the same result: a vector store keyed by ticker (newest valid
vector wins) and a first-price-per-title table (earliest feed position wins). Every
micro-batch writes its outputs to folders named by its batch id, so a replayed batch
replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosslink.operators.relational import first_per_group
from crosslink.operators.vectors import CHECK_FAILURES, audit_vectors, usable_vectors
from crosslink.plans import board, link
from crosslink.plans.listing import open_events
from crosslink.streaming.landings import run_available, table_stream

VECTOR_SCHEMA = "ticker string, series_ticker string, model string, encoded_at timestamp, v array<float>"


def _versioned_latest(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        versions = spark.read.parquet(path)
    except Exception as err:  # no version written yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
    newest = versions.agg(F.max("batch")).first()[0]
    return spark.read.parquet(f"{path}/batch={newest:06d}")


def vector_store_stream(spark: SparkSession, base: str, folder: str) -> DataFrame:
    """One usable vector per ticker, merged as market vectors stream in; failures quarantined."""
    store_path = f"{folder}/store"
    store_schema = "ticker string, encoded_at timestamp, model string, v array<float>"

    def handle(batch: DataFrame, batch_id: int) -> None:
        audited = audit_vectors(batch, "market", "ticker")
        audited.where(F.col("verdict").isin(*CHECK_FAILURES)).write.mode("overwrite").parquet(
            f"{folder}/quarantine/batch={batch_id:06d}"
        )
        previous = _versioned_latest(spark, store_path, store_schema)
        merged = usable_vectors(previous.unionByName(batch.select(*previous.columns)), "ticker")
        merged.write.mode("overwrite").parquet(f"{store_path}/batch={batch_id:06d}")

    run_available(table_stream(spark, base, "market_vectors", VECTOR_SCHEMA), handle, f"{folder}/_checkpoint")
    return _versioned_latest(spark, store_path, store_schema)


BOARD_EVENT_SCHEMA = (
    "event_ticker string, series_ticker string, title string, sub_title string, category string, "
    "mutually_exclusive boolean, feed_pos bigint, markets array<struct<ticker:string,status:string,"
    "rules_primary:string,yes_sub_title:string,expiration_time:string,expected_expiration_time:string,"
    "yes_bid_dollars:string,yes_ask_dollars:string,no_bid_dollars:string,no_ask_dollars:string,volume:bigint>>"
)


def link_stream(spark: SparkSession, base: str, listing_events: DataFrame, listing_vectors: DataFrame,
                market_vectors: DataFrame, folder: str) -> DataFrame:
    """Link board events arriving as a stream against the static listing snapshot and vectors.

    Candidates (open listing events with usable vectors) are static. Per batch, the arriving
    active markets are merged into the stored first-price-per-title table, matched, and their
    link rows written; the result is all batches' rows.
    """
    opened = open_events(listing_events)
    candidates = link.candidate_vectors(opened, listing_vectors)
    prices_path = f"{folder}/prices"
    price_schema = "title string, feed_pos bigint, market_pos int, " + ", ".join(
        f"{c} {t}" for c, t in [("category", "string"), ("event_ticker", "string"), ("expiration_time", "timestamp")]
        + [(p, "string") for p in board.PRICE_FIELDS]
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        active = board.board_active_markets(batch)
        firsts = active.select("title", "feed_pos", "market_pos", "category", "event_ticker", "expiration_time", *board.PRICE_FIELDS)
        merged_prices = _first_per_title(_versioned_latest(spark, prices_path, price_schema).unionByName(firsts))
        merged_prices.write.mode("overwrite").parquet(f"{prices_path}/batch={batch_id:06d}")
        prices = board.first_price_per_title(spark.read.parquet(f"{prices_path}/batch={batch_id:06d}"))
        winners = link.nearest_events(link.query_vectors(active, market_vectors), candidates)
        rows = active.select(F.col("event_ticker2").alias("ticker"), "title")
        link.link_rows(rows, winners, opened, prices, "ticker").write.mode("overwrite").parquet(
            f"{folder}/links/batch={batch_id:06d}"
        )

    run_available(table_stream(spark, base, "board_events", BOARD_EVENT_SCHEMA), handle, f"{folder}/_checkpoint")
    try:
        return spark.read.parquet(f"{folder}/links").select(*link.LINK_COLUMNS)
    except Exception as err:  # the stream held no batches
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], link.LINK_SCHEMA)
        raise


def _first_per_title(rows: DataFrame) -> DataFrame:
    """Per title (null is one group) the row first in feed order: an order-free merge."""
    keep = [c for c in rows.columns if c != "title"]
    return first_per_group(rows, ["title"], [F.col("feed_pos"), F.col("market_pos")], keep)
