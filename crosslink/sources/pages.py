"""Landed HTTP responses of both venues: auditing landings, crawl progress and page events.

Each nightly crawl walks a venue's feed page by page and lands every HTTP attempt as a
row (``page_id``, ``crawl_id``, ``page_no``, ``fetched_at``, ``http_status``, ``body``).
Attempts fail, repeat and arrive out of order, so ingestion goes in three steps:

1. **facts and audit** - classify each landing from its status and body, then mark the one
   landing accepted per (crawl, page). Only a handful of small columns leave this step;
   bodies are parsed where they lie and never shuffled for it.
2. **progress** - per crawl, find the page that ends it and the first page that never
   landed well; together they give the pages a crawl may use. Gaps are found with an
   anti join and a grouped minimum, so a crawl with millions of pages is spread over many
   tasks instead of being sorted in one.
3. **events** - the bodies of the used pages are joined back by ``page_id`` (a broadcast
   when the id list is small, a shuffle join otherwise) and cut into their events.

Bodies are parsed with ``try_parse_json`` into VARIANT, so absent keys (SQL null) stay
distinguishable from JSON nulls, and numbers that arrive quoted can be read either way. It
refuses some valid JSON: objects with a repeated key and very large documents. Bodies that
it refuses are read a second time by :mod:`crosslink.sources.plain_json`, event by event.

:class:`crosslink.sources.store.PageStore` keeps facts and events, so that later runs read
only what has landed since.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosslink.functions.jsonvals import as_bigint, as_bool, as_double, as_scalar_text, as_text, field, kind
from crosslink.functions.time import parse_instant
from crosslink.session import durable
from crosslink.sources import plain_json

LISTING = "listing"
BOARD = "board"

LANDING_KEYS = ["page_id", "crawl_id", "page_no"]


def _top_kind(body: Column) -> Column:
    """Kind of a JSON document from its first significant character (valid JSON assumed)."""
    first = F.regexp_extract(body, r"^\s*(\S)", 1)
    return (
        F.when(first == "[", F.lit("array"))
        .when(first == "{", F.lit("object"))
        .when(first == '"', F.lit("string"))
        .when(first == "n", F.lit("null"))
        .when(first.isin("t", "f"), F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def _parsed(pages: DataFrame) -> DataFrame:
    """Landings with the body parsed once (``_j``) and its top-level kind (``_k``)."""
    # As the only item of an array, a body with anything after its end is no valid JSON.
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    return pages.withColumn("_w", wrapped).select(
        *LANDING_KEYS, "fetched_at", "http_status",
        F.when(F.variant_get("_w", "$[1]", "variant").isNull(), F.variant_get("_w", "$[0]", "variant")).alias("_j"),
        _top_kind(F.col("body")).alias("_k"), F.col("body").isNotNull().alias("_full"),
    )


UNREAD = "unread"  # a body that has to be looked at a second time
SHAPE = ["kind", "n", "has_error", "has_events", "has_cursor", "open_cursor"]


def _verdicts(looks: DataFrame, venue: str) -> DataFrame:
    """Facts of landings from their status and the shape of their JSON (``kind`` is null for none)."""
    kind_, n = F.col("kind"), F.col("n").cast("int")
    verdict = F.when(F.col("http_status") != 200, F.lit("http_error")).when(kind_ == UNREAD, F.lit(UNREAD)).when(kind_.isNull(), F.lit("bad_json"))
    if venue == LISTING:
        verdict = verdict.when(kind_ != "array", F.lit("wrong_shape")).when(n == 0, F.lit("empty")).otherwise(F.lit("ok"))
        counted, last = F.col("verdict").isin("ok", "empty"), F.lit(None).cast("boolean")
    else:
        verdict = (
            verdict.when(kind_ != "object", F.lit("wrong_shape"))
            .when(F.col("has_error"), F.lit("error_body"))
            .when(~F.col("has_events") & ~F.col("has_cursor"), F.lit("no_keys"))
            .otherwise(F.lit("ok"))
        )
        counted, last = F.col("verdict") == "ok", ~F.col("open_cursor")
    judged = looks.withColumn("verdict", verdict)
    return judged.select(
        *LANDING_KEYS, "fetched_at", "verdict",
        F.when(counted, n).alias("n_events"), F.when(counted, last).alias("is_last"), "plain",
    )


def page_facts(pages: DataFrame, venue: str) -> DataFrame:
    """One row per landing: verdict, number of events, last-page flag and how its body is read.

    Listing verdicts: ``http_error`` (status not 200), ``bad_json`` (null or unparsable body),
    ``wrong_shape`` (not an array), ``empty`` (``[]``, the end of a crawl) and ``ok``. Board
    verdicts: ``http_error``, ``bad_json``, ``wrong_shape`` (not an object), ``error_body`` (has an
    ``error`` key), ``no_keys`` (neither ``events`` nor ``cursor``) and ``ok``. A board page is the
    last when its cursor is absent, null or empty. ``plain`` marks bodies that only the second
    reader understands. The result is checkpointed; a row depends on its landing alone.
    """
    p, whole = _parsed(pages), F.col("_j")
    cursor, events = field(whole, "cursor"), field(whole, "events")
    listed = whole if venue == LISTING else events
    shape = {
        "kind": F.when(whole.isNotNull(), F.col("_k")).when(F.col("_full"), F.lit(UNREAD)),
        "n": F.coalesce(F.array_size(F.try_variant_get(listed, "$", "array<variant>")), F.lit(0)),
        "has_error": field(whole, "error").isNotNull(),
        "has_events": events.isNotNull(),
        "has_cursor": cursor.isNotNull(),
        "open_cursor": cursor.isNotNull() & ~F.is_variant_null(cursor) & (F.coalesce(as_text(cursor), F.lit("x")) != ""),
    }
    landing = [*LANDING_KEYS, "fetched_at", "http_status"]
    first = durable(_verdicts(p.select(*landing, *[column.alias(name) for name, column in shape.items()], F.lit(False).alias("plain")), venue))
    unread = first.where(F.col("verdict") == UNREAD).select("page_id")
    if unread.isEmpty():
        return first
    again = plain_json.shapes(pages.join(unread, "page_id", "left_semi"), [*landing], SHAPE).withColumn("plain", F.lit(True))
    return durable(first.where(F.col("verdict") != UNREAD).unionByName(_verdicts(again, venue)))


def accept(facts: DataFrame, venue: str) -> DataFrame:
    """Mark the landing accepted for each (crawl, page): the latest good one, then the smallest page_id."""
    eligible = F.col("verdict").isin("ok", "empty") if venue == LISTING else F.col("verdict") == "ok"
    w = Window.partitionBy("crawl_id", "page_no").orderBy((~eligible).asc(), F.col("fetched_at").desc(), F.col("page_id").asc())
    accepted = facts.withColumn("accepted", eligible & (F.row_number().over(w) == 1))
    ends = F.col("verdict") == "empty" if venue == LISTING else F.col("is_last")
    return accepted.withColumn("ends_crawl", F.col("accepted") & ends)


def crawl_progress(audit: DataFrame, venue: str) -> DataFrame:
    """Per crawl: end page, first gap, pages used, completeness, events and landings.

    ``audit`` comes from :func:`accept`. A listing
    crawl uses the pages before its end page (the ``[]`` page adds nothing); a board crawl
    uses pages up to and including its last page. Without an end page, or past a gap, a
    crawl uses its leading run of accepted pages. ``used_below`` is the exclusive page
    bound the event extraction applies.
    """
    acc = audit.where(F.col("accepted") & (F.col("page_no") >= 0)).select("crawl_id", "page_no", "n_events", "ends_crawl")
    crawls = audit.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("landings"))
    ends = acc.where("ends_crawl").groupBy("crawl_id").agg(F.min("page_no").alias("end_page"))
    have = acc.select("crawl_id", "page_no")
    after = have.select("crawl_id", (F.col("page_no") + 1).alias("page_no"))
    starts = crawls.select("crawl_id", F.lit(0).cast("bigint").alias("page_no"))
    gaps = (
        after.unionByName(starts)
        .join(have, ["crawl_id", "page_no"], "left_anti")
        .groupBy("crawl_id").agg(F.min("page_no").alias("_gap"))
    )
    base = crawls.join(ends, "crawl_id", "left").join(gaps, "crawl_id", "left")
    gap, end = F.col("_gap"), F.col("end_page")
    first_gap = F.when(end.isNull() | (gap < end), gap)
    if venue == LISTING:
        used_below = F.when(end.isNull(), gap).otherwise(F.least(end, gap))
    else:
        used_below = F.when(end.isNotNull() & (end < gap), end + 1).otherwise(gap)
    base = base.select(
        "crawl_id", "end_page", first_gap.alias("first_gap"), used_below.alias("used_below"), "landings"
    )
    used = acc.join(base.select("crawl_id", "used_below"), "crawl_id").where(F.col("page_no") < F.col("used_below"))
    counts = used.groupBy("crawl_id").agg(F.sum("n_events").alias("events"))
    out = base.join(counts, "crawl_id", "left")
    return out.select(
        F.lit(venue).alias("venue"), "crawl_id", "end_page", "first_gap",
        F.col("used_below").alias("pages_used"),
        (F.col("end_page").isNotNull() & F.col("first_gap").isNull()).alias("complete"),
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        "landings", "used_below",
    )


def used_landings(audit: DataFrame, progress: DataFrame) -> DataFrame:
    """(page_id, crawl_id, page_no, plain) of the accepted landings each crawl uses."""
    acc = audit.where("accepted").select(*LANDING_KEYS, "plain")
    bounds = progress.select("crawl_id", "used_below")
    return acc.join(bounds, "crawl_id").where(
        (F.col("page_no") >= 0) & (F.col("page_no") < F.col("used_below"))
    ).select(*LANDING_KEYS, "plain")


def page_elements(pages: DataFrame, used: DataFrame, venue: str, second_reader: bool) -> DataFrame:
    """Each event of the used landings as VARIANT: ``(page_id, crawl_id, page_no, event_pos, e)``."""
    picked = lambda plain: pages.select("page_id", "body").join(used.where(F.col("plain") == plain).drop("plain"), "page_id")
    whole = F.try_parse_json("body")
    listed = F.try_variant_get(whole if venue == LISTING else field(whole, "events"), "$", "array<variant>")
    found = picked(False).select(*LANDING_KEYS, F.posexplode(listed).alias("event_pos", "e"))
    if not second_reader:
        return found
    return found.union(plain_json.elements(picked(True), LANDING_KEYS).select(*LANDING_KEYS, "event_pos", F.try_parse_json("event").alias("e")))


# ---------------------------------------------------------------- listing page events

LISTING_MARKET_TYPE = (
    "array<struct<id:string,question:string,outcomePrices:string,lastTradePrice:double,"
    "bestBid:double,bestAsk:double,volume:string>>"
)


def _listing_markets(m: Column) -> Column:
    """A served ``markets`` value as the typed market list; not a list gives null."""
    items = F.try_variant_get(m, "$", "array<variant>")
    return F.transform(
        items,
        lambda x: F.struct(
            as_scalar_text(field(x, "id")).alias("id"),
            as_text(field(x, "question")).alias("question"),
            as_text(field(x, "outcomePrices")).alias("outcomePrices"),
            as_double(field(x, "lastTradePrice")).alias("lastTradePrice"),
            as_double(field(x, "bestBid")).alias("bestBid"),
            as_double(field(x, "bestAsk")).alias("bestAsk"),
            as_scalar_text(field(x, "volume")).alias("volume"),
        ),
    ).cast(LISTING_MARKET_TYPE)


LISTING_INGEST_COLUMNS = [
    "crawl_id", "page_no", "event_pos", "id", "title", "description", "endDate", "startDate",
    "volume", "liquidity", "active", "closed", "category", "tags",
]


def listing_page_events(elements: DataFrame, open_only: bool = True) -> DataFrame:
    """Events of listing pages from their ``elements``, one row each, repeats kept.

    With ``open_only`` only elements that are objects with ``closed`` exactly false are
    kept. Besides the slim ingest columns, with ``tags`` as served, the rows carry ``slug``, the
    typed ``markets`` list for linking and ``_e``, the element itself as VARIANT.
    """
    closed = field(F.col("e"), "closed")
    kept = elements.where((kind(closed) == "boolean") & ~as_bool(closed)) if open_only else elements
    e = F.col("e")
    return kept.select(
        "crawl_id", "page_no", F.col("event_pos").cast("int").alias("event_pos"),
        as_scalar_text(field(e, "id")).alias("id"),
        as_text(field(e, "slug")).alias("slug"),
        as_text(field(e, "title")).alias("title"),
        as_text(field(e, "description")).alias("description"),
        as_text(field(e, "endDate")).alias("endDate"),
        as_text(field(e, "startDate")).alias("startDate"),
        as_double(field(e, "volume")).alias("volume"),
        as_double(field(e, "liquidity")).alias("liquidity"),
        as_bool(field(e, "active")).alias("active"),
        as_bool(closed).alias("closed"),
        as_text(field(e, "category")).alias("category"),
        F.when(~F.is_variant_null(field(e, "tags")), field(e, "tags")).alias("tags"),
        _listing_markets(field(e, "markets")).alias("markets"),
        e.alias("_e"),
    )


# ---------------------------------------------------------------- board page events


def _defaulted_text(v: Column, default: str = "") -> Column:
    """Absent key gives ``default``; JSON null stays null; a string is copied."""
    return F.when(v.isNull(), F.lit(default)).otherwise(as_text(v))


def _defaulted_volume(v: Column) -> Column:
    return F.when(v.isNull(), F.lit(0).cast("bigint")).otherwise(as_bigint(v))


def board_page_markets(elements: DataFrame) -> DataFrame:
    """Every market of every event on board pages, from the pages' ``elements``, before any status filter.

    Absent event ``title``/``event_ticker``/``category`` become '' and an absent market
    ``volume`` 0, as the venue's client does; explicit nulls stay null. Expiration strings
    are parsed to UTC timestamps.
    """
    e = F.col("e")
    markets = elements.select(
        "crawl_id", "page_no", "event_pos",
        _defaulted_text(field(e, "title")).alias("title"),
        _defaulted_text(field(e, "event_ticker")).alias("event_ticker"),
        _defaulted_text(field(e, "category")).alias("category"),
        as_text(field(e, "series_ticker")).alias("series_ticker"),
        F.posexplode(F.try_variant_get(field(e, "markets"), "$", "array<variant>")).alias("market_pos", "m"),
    )
    m = F.col("m")
    return markets.select(
        "crawl_id", "page_no", F.col("event_pos").cast("int").alias("event_pos"),
        F.col("market_pos").cast("int").alias("market_pos"),
        "title",
        as_text(field(m, "rules_primary")).alias("rules_primary"),
        "category",
        as_text(field(m, "status")).alias("status"),
        parse_instant(as_text(field(m, "expected_expiration_time"))).alias("expected_expiration_time"),
        "event_ticker",
        as_text(field(m, "ticker")).alias("event_ticker2"),
        as_text(field(m, "yes_sub_title")).alias("yes_sub_title"),
        as_text(field(m, "yes_bid_dollars")).alias("yes_bid_dollars"),
        as_text(field(m, "yes_ask_dollars")).alias("yes_ask_dollars"),
        as_text(field(m, "no_bid_dollars")).alias("no_bid_dollars"),
        as_text(field(m, "no_ask_dollars")).alias("no_ask_dollars"),
        parse_instant(as_text(field(m, "expiration_time"))).alias("expiration_time"),
        _defaulted_volume(field(m, "volume")).alias("volume"),
        "series_ticker",
    )


BOARD_INGEST_COLUMNS = [
    "crawl_id", "page_no", "event_pos", "market_pos", "title", "rules_primary", "category", "status",
    "expected_expiration_time", "event_ticker", "event_ticker2", "yes_sub_title",
    "yes_bid_dollars", "yes_ask_dollars", "no_bid_dollars", "no_ask_dollars", "expiration_time", "volume",
]


# ---------------------------------------------------------------- whole-table helpers


class Landings:
    """Audit, crawl progress and used pages of one venue's landed pages."""

    def __init__(self, pages: DataFrame | None, venue: str, facts: DataFrame | None = None, stored: DataFrame | None = None):
        """Audit and crawl progress are computed once and checkpointed.

        Both are small (one row per landing, one per crawl, no bodies) and every later
        step reads them several times; checkpointing keeps bodies from being parsed again
        for each use and cuts the lineage, so a lost executor does not force the whole
        audit to be recomputed. A store passes the ``facts`` and events it has kept.
        """
        self.pages = pages
        self.venue = venue
        self.stored = stored
        self.audit = durable(accept(page_facts(pages, venue) if facts is None else facts, venue))
        self.progress = durable(crawl_progress(self.audit, venue))
        self.used = used_landings(self.audit, self.progress)

    def elements(self, used: DataFrame | None = None) -> DataFrame:
        """The events of the used landings, or of those given, as :func:`page_elements` has them."""
        used = self.used if used is None else used
        if self.stored is not None:
            return self.stored.join(used.select("page_id"), "page_id", "left_semi")
        return page_elements(self.pages, used, self.venue, not self.audit.where("accepted and plain").isEmpty())

    def starts(self) -> DataFrame:
        """(crawl_id, started_at): the earliest landing of each crawl, whatever its status."""
        return self.audit.groupBy("crawl_id").agg(F.min("fetched_at").alias("started_at"))

    def latest_complete(self) -> DataFrame:
        """The complete crawl with the largest crawl_id (zero or one row)."""
        best = self.progress.where("complete").agg(F.max("crawl_id").alias("crawl_id"))
        return self.progress.join(best, "crawl_id")

    def used_in(self, crawls: DataFrame) -> DataFrame:
        return self.used.join(crawls.select("crawl_id"), "crawl_id")

    def quarantine(self, accepted_verdicts: tuple[str, ...]) -> DataFrame:
        """Landings whose verdict is not among ``accepted_verdicts``, with their raw row."""
        bad = self.audit.where(~F.col("verdict").isin(*accepted_verdicts)).select("page_id", "verdict")
        return self.pages.join(bad, "page_id")


def latest_complete_crawls(listing: Landings, board: Landings) -> DataFrame:
    """Per venue, its newest complete crawl with start time, pages used and events."""
    parts = []
    for land in (listing, board):
        pick = land.latest_complete().select("venue", "crawl_id", "pages_used", "events")
        parts.append(pick.join(land.starts(), "crawl_id").select("venue", "crawl_id", "started_at", "pages_used", "events"))
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- schema of the served events


def key_profile(events: DataFrame) -> DataFrame:
    """Per top-level key of the event objects: how many hold it, how many hold null, and its JSON types.

    ``events`` carries each served element as VARIANT in ``_e``; non-objects hold no keys.
    """
    entries = events.select(F.explode(F.try_variant_get("_e", "$", "map<string,variant>")).alias("key_name", "v"))
    k = kind(F.col("v"))
    return entries.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("events_with_key"),
        F.count(F.when(k == "null", 1)).alias("events_null"),
        F.array_sort(F.collect_set(F.when(k != "null", k))).alias("json_types"),
    )


def infer_records(events: DataFrame) -> DataFrame:
    """A table from event objects whose keys differ: the union of keys as columns, null where absent.

    The merged schema is found with one distributed aggregate (``schema_of_variant_agg``);
    only the schema string reaches the driver. Each value is then read with that schema.
    """
    objects = events.where(F.try_variant_get("_e", "$", "map<string,variant>").isNotNull())
    schema = objects.agg(F.schema_of_variant_agg("_e").alias("s")).first()["s"]
    if not schema or not schema.startswith("OBJECT<"):
        return objects.select("crawl_id", "page_no", "event_pos")
    ddl = re.sub(r"\bVOID(?=[,>])", "STRING", schema.replace("OBJECT<", "STRUCT<"))  # keys that only hold null
    typed = objects.select("crawl_id", "page_no", "event_pos", F.try_variant_get("_e", "$", ddl).alias("r"))
    return typed.select("crawl_id", "page_no", "event_pos", "r.*")
