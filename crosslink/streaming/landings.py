"""Structured Streaming over landed pages and vectors.

Landed tables grow as crawls run, so these jobs read them with ``readStream`` and process
each micro-batch in ``foreachBatch``:

1. the batch's rows are appended to a **landing log** below the job folder, written to a
   folder named by the batch id (a replayed batch overwrites its own folder, never adds a
   second copy) and partitioned by ``crawl_id``;
2. the crawls the batch touched are **recomputed from the log** with the same batch code
   the offline jobs use (audit, acceptance, progress, extraction), so a late or better
   landing replaces what an earlier one produced;
3. each recomputed crawl's rows are written as a new **version** (folder of the batch id)
   and a manifest records which crawls the batch rewrote. Readers take each crawl's latest
   version, so nothing is ever deleted and a crawl whose rows shrink is still right.

Offsets are checkpointed by Spark, and every write is idempotent per batch id, so a
restart neither loses nor repeats landings. No watermark is used: a landing days late is
still applied to its crawl. ``Trigger.availableNow`` processes what has landed and stops,
which is how the jobs below run; the same ``foreachBatch`` works under a processing-time
trigger for a long-running stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosslink.plans.states import StateTable
from crosslink.sources import pages as P
from crosslink.sources.snapshots import nested_as_json
from crosslink.sources.store import CrawlVersions

PAGE_SCHEMA = {
    P.LISTING: "page_id bigint, crawl_id bigint, page_no bigint, request_offset bigint, fetched_at timestamp, http_status int, body string",
    P.BOARD: "page_id bigint, crawl_id bigint, page_no bigint, request_cursor string, fetched_at timestamp, http_status int, body string",
}


def table_stream(spark: SparkSession, base: str, table: str, schema: str) -> DataFrame:
    """A file stream over ``<base>/<table>.parquet``, a single file or a folder that files are added to."""
    # Written as a pattern, since a plain path has to be a folder for a stream.
    return spark.readStream.schema(schema).parquet(f"{base.rstrip('/')}/{table}.parque[t]")


def run_available(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now with ``handle(batch, batch_id)`` and stop."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


class LandingLog:
    """Durable log of arrived landings, one folder per batch, partitioned by crawl."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.path = f"{folder.rstrip('/')}/landings"

    def append(self, batch: DataFrame, batch_id: int) -> list[int]:
        batch.write.mode("overwrite").partitionBy("crawl_id").parquet(f"{self.path}/batch={batch_id}")
        return [r[0] for r in batch.select("crawl_id").distinct().collect()]

    def crawls(self, crawl_ids: list[int], columns: list[str]) -> DataFrame:
        """All logged landings of the given crawls, each landing once."""
        logged = self.spark.read.parquet(self.path).where(F.col("crawl_id").isin(crawl_ids))
        return logged.select(*columns).dropDuplicates(["page_id"])


def stream_pages(
    spark: SparkSession,
    base: str,
    venue: str,
    folder: str,
    recompute: Callable[[P.Landings, list[int], int], None],
) -> None:
    """Stream one venue's landings and call ``recompute(landings, crawl_ids, batch_id)`` per batch.

    ``landings`` covers every logged landing of the crawls the batch touched. Landings
    that fail their audit are written to ``quarantine/batch=N`` as they arrive.
    """
    table = "listing_pages" if venue == P.LISTING else "board_pages"
    schema = PAGE_SCHEMA[venue]
    columns = [c.strip().split(" ")[0] for c in schema.split(",")]
    log = LandingLog(spark, folder)
    good = ("ok", "empty") if venue == P.LISTING else ("ok",)

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = log.append(batch, batch_id)
        if not touched:
            return
        land = P.Landings(log.crawls(touched, columns), venue)
        bad = land.audit.join(batch.select("page_id"), "page_id").where(~F.col("verdict").isin(*good))
        land.pages.join(bad.select("page_id", "verdict"), "page_id").write.mode("overwrite").parquet(
            f"{folder}/quarantine/batch={batch_id}"
        )
        recompute(land, touched, batch_id)

    run_available(table_stream(spark, base, table, schema), handle, f"{folder}/_checkpoint")


# ---------------------------------------------------------------- jobs built on the pattern

BOARD_ROWS_SCHEMA = (
    "crawl_id bigint, page_no bigint, event_pos int, market_pos int, title string, rules_primary string, "
    "category string, status string, expected_expiration_time timestamp, event_ticker string, event_ticker2 string, "
    "yes_sub_title string, yes_bid_dollars string, yes_ask_dollars string, no_bid_dollars string, "
    "no_ask_dollars string, expiration_time timestamp, volume bigint"
)
LISTING_ROWS_SCHEMA = (
    "crawl_id bigint, page_no bigint, event_pos int, id string, title string, description string, endDate string, "
    "startDate string, volume double, liquidity double, active boolean, closed boolean, category string, tags string"
)
HEALTH_SCHEMA = (
    "venue string, crawl_id bigint, end_page bigint, first_gap bigint, pages_used bigint, complete boolean, "
    "events bigint, landings bigint"
)


def board_ingest_stream(spark: SparkSession, base: str, folder: str) -> DataFrame:
    """Active markets of every board crawl, kept current as landings stream in."""
    versions = CrawlVersions(spark, f"{folder}/markets", BOARD_ROWS_SCHEMA)

    def recompute(land: P.Landings, touched: list[int], batch_id: int) -> None:
        rows = P.board_page_markets(land.elements()).where(F.col("status") == "active")
        versions.write(rows.select(*P.BOARD_INGEST_COLUMNS), touched, batch_id)

    stream_pages(spark, base, P.BOARD, folder, recompute)
    return versions.current()


def listing_ingest_stream(spark: SparkSession, base: str, folder: str) -> DataFrame:
    """Open events of every listing crawl, resumable: each run continues from the durable log."""
    versions = CrawlVersions(spark, f"{folder}/events", LISTING_ROWS_SCHEMA)

    def recompute(land: P.Landings, touched: list[int], batch_id: int) -> None:
        rows = P.listing_page_events(land.elements())
        versions.write(nested_as_json(rows.select(*P.LISTING_INGEST_COLUMNS)), touched, batch_id)

    stream_pages(spark, base, P.LISTING, folder, recompute)
    return versions.current()


def crawl_health_stream(spark: SparkSession, base: str, folder: str) -> DataFrame:
    """Crawl progress of both venues, each crawl's row refreshed whenever one of its landings arrives."""
    parts = []
    for venue in (P.LISTING, P.BOARD):
        versions = CrawlVersions(spark, f"{folder}/{venue}/health", HEALTH_SCHEMA)

        def recompute(land: P.Landings, touched: list[int], batch_id: int, versions=versions) -> None:
            cols = [c.strip().split(" ")[0] for c in HEALTH_SCHEMA.split(",")]
            versions.write(land.progress.select(*cols), touched, batch_id)

        stream_pages(spark, base, venue, f"{folder}/{venue}", recompute)
        parts.append(versions.current())
    return parts[0].unionByName(parts[1])


def state_stream(spark: SparkSession, base: str, venue: str, folder: str) -> DataFrame:
    """Current state per key (ticker or event id), kept up to date as landings stream in.

    Each batch merges the crawls that it touched into the stored state table.
    """
    table = StateTable(spark, folder, venue)
    stream_pages(spark, base, venue, folder, lambda land, touched, batch_id: table.merge(land, touched, batch_id))
    return table.current()
