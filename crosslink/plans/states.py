"""Current-state tables that are stored and brought up to date crawl by crawl.

A :class:`StateTable` keeps three things below its folder: each crawl's rows (one per key), the
state table after every update, and which landings each crawl was merged from. An update reads
the pages of new and changed crawls only and merges them into the last state. A crawl that is
merged again, because a page of it landed late or landed anew, first leaves the state; only keys
whose value came from it and that it no longer holds are looked up in the rows of older crawls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosslink.plans import crawls
from crosslink.sources import pages as P
from crosslink.sources.store import CrawlVersions, read_or_empty

STATE_OF = {
    P.BOARD: (
        "ticker", crawls.BOARD_STATE_FIELDS, crawls.BOARD_FEED,
        "event_ticker: string, status: string, yes_bid_dollars: string, yes_ask_dollars: string, "
        "no_bid_dollars: string, no_ask_dollars: string, volume: bigint",
    ),
    P.LISTING: (
        "id", crawls.LISTING_STATE_FIELDS, crawls.LISTING_FEED,
        "title: string, endDate: string, volume: double, liquidity: double, closed: boolean",
    ),
}
ORDER = "struct<started_at: timestamp, crawl_id: bigint>"


class StateTable:
    """One venue's current state: a row for each board ticker or listing event id."""

    def __init__(self, spark: SparkSession, folder: str, venue: str):
        self.spark, self.folder, self.venue = spark, folder.rstrip("/"), venue
        self.key, self.fields, self.feed, types = STATE_OF[venue]
        self.rows = CrawlVersions(spark, f"{self.folder}/per_crawl", f"crawl_id bigint, {self.key} string, started_at timestamp, s struct<{types}>")
        self.schema = f"{self.key} string, s struct<{types}>, last_order {ORDER}, crawls array<{ORDER}>"

    def _merged(self) -> DataFrame:
        """What each update merged: (crawl_id, mark, batch); written last, so it names finished updates only."""
        return read_or_empty(self.spark, f"{self.folder}/merged", "crawl_id bigint, mark bigint, batch int")

    def _state(self, batch: int | None) -> DataFrame:
        if batch is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/state/batch={batch}")

    def current(self) -> DataFrame:
        newest = self._merged().agg(F.max("batch")).first()[0]
        return crawls.state_table(self._state(newest), self.key, self.fields)

    def update(self, land: P.Landings) -> DataFrame:
        """Merge the crawls whose used landings aren't those merged before; returns the state table."""
        done = self._merged()
        last = done.groupBy("crawl_id").agg(F.max_by("mark", "batch").alias("known"))
        marks = _marks(land).join(last, "crawl_id", "left")
        changed = [row.crawl_id for row in marks.where("known is null or known != mark").collect()]  # one row a crawl
        if changed:
            newest = done.agg(F.max("batch")).first()[0]
            self.merge(land, changed, 0 if newest is None else newest + 1)
        return self.current()

    def merge(self, land: P.Landings, crawl_ids: list[int], batch: int) -> None:
        """Merge these crawls as update number ``batch``; repeating an update changes nothing."""
        key, chosen = self.key, F.col("crawl_id").isin(crawl_ids)
        before = self._merged().where(F.col("batch") < batch)
        newest, again = before.agg(F.max("batch"), F.count(F.when(chosen, 1))).first()
        served = (crawls.board_rows if self.venue == P.BOARD else crawls.listing_rows)(land, land.used.where(chosen))
        per_crawl = crawls.crawl_states(served, key, self.fields, self.feed)
        self.rows.write(per_crawl.select("crawl_id", key, "started_at", "s"), crawl_ids, batch)

        history = self.rows.current()
        state = self._state(newest)
        if again:
            state = crawls.without_crawls(state, key, crawl_ids)
        state = crawls.merge_states(state, crawls.as_state(history.where(chosen), key), key)
        if again:
            newest_crawl = F.array_max("crawls")
            state = state.where(F.size("crawls") > 0)
            lost = state.where(F.col("last_order").isNull() | (F.col("last_order") < newest_crawl)).select(key, newest_crawl["crawl_id"].alias("crawl_id"))
            state = crawls.merge_states(state, crawls.as_state(history.join(lost, [key, "crawl_id"], "left_semi"), key), key)
        state.write.mode("overwrite").parquet(f"{self.folder}/state/batch={batch}")
        _marks(land).where(chosen).coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/merged/batch={batch}")


def _marks(land: P.Landings) -> DataFrame:
    """A number for each crawl that changes with its start and the landings used: (crawl_id, mark)."""
    used = land.used.groupBy("crawl_id").agg(F.sum(F.xxhash64("page_id") % 1_000_003).alias("pages"))
    return land.starts().join(used, "crawl_id", "left").select("crawl_id", F.xxhash64("started_at", "pages").alias("mark"))
