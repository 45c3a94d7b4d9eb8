"""Landed pages that are read once: what each landing says, kept from run to run.

``add`` reads the landings that aren't known yet and stores two tables below its folder, one
part for each call: ``facts`` (one row per landing, see :func:`crosslink.sources.pages.page_facts`)
and ``events`` (the events of good landings, see :func:`crosslink.sources.pages.page_elements`). A
later landing can change which one is accepted for a page, so the events of all good ones are
kept. Facts are written last: a part without finished facts counts as not read, and is written anew.

:class:`CrawlVersions` keeps rows made from crawls, where a crawl's rows can be replaced by later ones.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosslink.sources import pages as P

FACTS = "page_id bigint, crawl_id bigint, page_no bigint, fetched_at timestamp, verdict string, n_events int, is_last boolean, plain boolean, part string"
EVENTS = "page_id bigint, crawl_id bigint, page_no bigint, event_pos int, e variant, part string"


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored table with the columns of ``schema`` in order, or an empty one where nothing has been written yet."""
    nothing = spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(path).select(*nothing.columns)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return nothing
        raise


class PageStore:
    """The landings of one venue that have been read so far."""

    def __init__(self, spark: SparkSession, folder: str, venue: str):
        self.spark, self.venue = spark, venue
        self.folder = f"{folder.rstrip('/')}/{venue}"

    def facts(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.folder}/facts", FACTS)

    def add(self, pages: DataFrame, part: str) -> int:
        """Read the landings of ``pages`` that aren't stored yet; returns how many these were.

        ``part`` names the part they are stored in. A part is finished by the run that begins it
        or written anew by a later one; landings that arrive afterwards belong in another part.
        """
        new = pages.join(self.facts().select("page_id"), "page_id", "left_anti")
        facts = P.page_facts(new, self.venue)
        n = facts.count()
        if n:
            good = facts.where(F.col("verdict") == "ok").select(*P.LANDING_KEYS, "plain")
            events = P.page_elements(pages, good, self.venue, second_reader=not good.where("plain").isEmpty())
            events.write.mode("overwrite").parquet(f"{self.folder}/events/part={part}")
            facts.write.mode("overwrite").parquet(f"{self.folder}/facts/part={part}")
        return n

    def landings(self, until: Column | None = None) -> P.Landings:
        """Audit and progress over everything stored, or over the landings that a condition on facts keeps."""
        facts = self.facts() if until is None else self.facts().where(until)
        events = read_or_empty(self.spark, f"{self.folder}/events", EVENTS)
        read = events.join(facts.select("page_id", "part"), ["page_id", "part"], "left_semi")  # not what a stopped run left
        return P.Landings(None, self.venue, facts=facts.drop("part"), stored=read.drop("part"))


class CrawlVersions:
    """Per-crawl rows kept as versions: ``rows/batch=N/crawl_id=C`` plus ``manifest/batch=N``."""

    def __init__(self, spark: SparkSession, folder: str, empty_schema: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.empty_schema = empty_schema
        self.schema = spark.createDataFrame([], empty_schema).schema

    def write(self, rows: DataFrame, crawl_ids: list[int], batch_id: int) -> None:
        rows.write.mode("overwrite").partitionBy("crawl_id").parquet(f"{self.folder}/rows/batch={batch_id}")
        manifest = self.spark.createDataFrame([(int(c),) for c in crawl_ids], "crawl_id bigint")
        manifest.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/manifest/batch={batch_id}")

    def current(self) -> DataFrame:
        """Each crawl's rows from the latest batch that rewrote it."""
        try:
            manifest = self.spark.read.parquet(f"{self.folder}/manifest")
        except Exception as err:  # nothing processed yet
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return self.spark.createDataFrame([], self.empty_schema)
            raise
        latest = manifest.groupBy("crawl_id").agg(F.max("batch").alias("batch"))
        try:
            rows = self.spark.read.parquet(f"{self.folder}/rows")
        except Exception as err:  # every rewrite so far produced no rows
            if "UNABLE_TO_INFER_SCHEMA" in str(err) or "PATH_NOT_FOUND" in str(err):
                return self.spark.createDataFrame([], self.empty_schema)
            raise
        return rows.join(F.broadcast(latest), ["crawl_id", "batch"]).to(self.schema)
