"""Loading the landed tables of both venues from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LISTING_EVENTS = "listing_events"
BOARD_EVENTS = "board_events"
LISTING_VECTORS = "listing_vectors"
MARKET_VECTORS = "market_vectors"
LISTING_PAGES = "listing_pages"
BOARD_PAGES = "board_pages"
ENCODER_VOCAB = "encoder_vocab"
ENCODER_WEIGHTS = "encoder_weights"


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``; projections and filters push down into the scan."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
