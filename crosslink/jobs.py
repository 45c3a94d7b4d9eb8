"""Runnable jobs: each takes a SparkSession and the folder holding the landed tables.

These are the entry points a scheduler or notebook calls. Each reads the Parquet tables
it needs from ``base`` and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosslink import tables as T
from crosslink.functions.text import match_text
from crosslink.functions.order import feed_order_columns
from crosslink.operators.approximate import approx_nearest
from crosslink.operators.encoders import hashed_text_vectors as _hashed_text_vectors
from crosslink.operators.encoders import with_model_vectors
from crosslink.operators.sentence_model import model_versions, sentence_encoder
from crosslink.operators.vectors import CHECK_FAILURES, audit_vectors, usable_vectors
from crosslink.plans import board, confidence, crawls, history, incremental, link, listing, nightly, options, reports
from crosslink.plans.states import StateTable
from crosslink.session import scratch_dir
from crosslink.sources import pages
from crosslink.sources.snapshots import read_snapshot_json, stored_bytes, write_json_lines, write_snapshot
from crosslink.sources.store import PageStore, read_or_empty
from crosslink.streaming import landings as landing_streams
from crosslink.streaming import stores


log = logging.getLogger(__name__)


def _read(spark, base, *names):
    return [T.load(spark, base, n) for n in names]


# ---------------------------------------------------------------- board snapshot


def board_market_flatten(spark: SparkSession, base: str) -> DataFrame:
    (events,) = _read(spark, base, T.BOARD_EVENTS)
    return board.flatten_markets(events)


def board_active_markets(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The active-market table of the board snapshot, saved as Parquet and JSON lines."""
    (events,) = _read(spark, base, T.BOARD_EVENTS)
    active = board.board_active_markets(events)
    write_snapshot(active, out or scratch_dir(spark, "board_active_markets"), "board_markets")
    return active


def expiration_parse(spark: SparkSession, base: str) -> DataFrame:
    (events,) = _read(spark, base, T.BOARD_EVENTS)
    return board.expiration_parse(events)


def iso_time_text(spark: SparkSession, base: str) -> DataFrame:
    (events,) = _read(spark, base, T.BOARD_EVENTS)
    return board.iso_time_text(board.board_active_markets(events))


def board_first_price_per_title(spark: SparkSession, base: str) -> DataFrame:
    (events,) = _read(spark, base, T.BOARD_EVENTS)
    return board.first_price_per_title(board.board_active_markets(events))


def board_event_dedup(spark: SparkSession, base: str) -> DataFrame:
    (events,) = _read(spark, base, T.BOARD_EVENTS)
    return board.event_dedup(events)


# ---------------------------------------------------------------- listing snapshot


def listing_open_slim(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The open listing events with the slim columns, saved as Parquet (tags as JSON text) and JSON lines."""
    (events,) = _read(spark, base, T.LISTING_EVENTS)
    slim = listing.open_slim(events)
    write_snapshot(slim, out or scratch_dir(spark, "listing_open_slim"), "listing_events")
    return slim


def listing_first_market(spark: SparkSession, base: str) -> DataFrame:
    (events,) = _read(spark, base, T.LISTING_EVENTS)
    return listing.first_market(events)


def listing_market_flatten(spark: SparkSession, base: str) -> DataFrame:
    (events,) = _read(spark, base, T.LISTING_EVENTS)
    return listing.market_flatten(events)


def listing_nested_json(spark: SparkSession, base: str) -> DataFrame:
    (events,) = _read(spark, base, T.LISTING_EVENTS)
    return listing.nested_json(events)


def listing_feed_rank(spark: SparkSession, base: str) -> DataFrame:
    (events,) = _read(spark, base, T.LISTING_EVENTS)
    return listing.feed_rank(events)


def listing_event_versions(spark: SparkSession, base: str) -> DataFrame:
    (events,) = _read(spark, base, T.LISTING_EVENTS)
    return listing.event_versions(events)


# ---------------------------------------------------------------- vectors and text


def vector_audit(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """A verdict for every stored vector row; writes the usable vectors and quarantines failed rows."""
    lv, mv = _read(spark, base, T.LISTING_VECTORS, T.MARKET_VECTORS)
    folder = out or scratch_dir(spark, "vector_audit")
    usable = usable_vectors(lv, "id").select(F.lit("listing").alias("side"), F.col("id").alias("item_key"), "encoded_at", "model", "v")
    usable = usable.unionByName(
        usable_vectors(mv, "ticker").select(F.lit("market").alias("side"), F.col("ticker").alias("item_key"), "encoded_at", "model", "v")
    )
    usable.write.mode("overwrite").parquet(f"{folder}/usable_vectors")
    audit = audit_vectors(lv, "listing", "id").unionByName(audit_vectors(mv, "market", "ticker"))
    audit.where(F.col("verdict").isin(*CHECK_FAILURES)).write.mode("overwrite").parquet(f"{folder}/quarantine")
    return audit.select("side", "item_key", "model", "encoded_at", "verdict")


def match_texts(spark: SparkSession, base: str) -> DataFrame:
    le, be = _read(spark, base, T.LISTING_EVENTS, T.BOARD_EVENTS)
    active = board.board_active_markets(be)
    markets = active.select(F.lit("market").alias("side"), F.col("event_ticker2").alias("item_key"), match_text("title", "rules_primary").alias("text"))
    events = listing.open_events(le).select(F.lit("listing").alias("side"), F.col("id").alias("item_key"), match_text("title", "description").alias("text"))
    return markets.unionByName(events)


def hashed_text_vectors(spark: SparkSession, base: str) -> DataFrame:
    return _hashed_text_vectors(match_texts(spark, base), "text")


def missing_vectors(spark: SparkSession, base: str) -> DataFrame:
    le, be, lv, mv = _read(spark, base, T.LISTING_EVENTS, T.BOARD_EVENTS, T.LISTING_VECTORS, T.MARKET_VECTORS)
    open_ids = listing.open_events(le).select(F.col("id").alias("item_key")).distinct()
    tickers = board.board_active_markets(be).select(F.col("event_ticker2").alias("item_key")).distinct()
    return reports.missing_vectors(open_ids, tickers, lv, mv)


def reencode_drift(spark: SparkSession, base: str) -> DataFrame:
    lv, mv = _read(spark, base, T.LISTING_VECTORS, T.MARKET_VECTORS)
    audit = audit_vectors(lv, "listing", "id").unionByName(audit_vectors(mv, "market", "ticker"))
    return reports.reencode_drift(audit)


# ---------------------------------------------------------------- linking


class _Linked:
    """The inputs and winners of one stored-vector link run over ``base``."""

    def __init__(self, spark: SparkSession, base: str, **options):
        le, be, lv, mv = _read(spark, base, T.LISTING_EVENTS, T.BOARD_EVENTS, T.LISTING_VECTORS, T.MARKET_VECTORS)
        self.listing_events, self.board_events = le, be
        self.listing_vectors, self.market_vectors = lv, mv
        self.active = board.board_active_markets(be)
        self.opened = listing.open_events(le)
        self.queries = link.query_vectors(self.active, mv)
        self.candidates = link.candidate_vectors(self.opened, lv)
        self.winners = link.nearest_events(self.queries, self.candidates, **options)


def nearest_listing_event(spark: SparkSession, base: str) -> DataFrame:
    return _Linked(spark, base).winners


def nearest_listing_event_hashed(spark: SparkSession, base: str) -> DataFrame:
    le, be = _read(spark, base, T.LISTING_EVENTS, T.BOARD_EVENTS)
    return link.nearest_listing_event_hashed(le, be)


def _snapshot_link_rows(spark: SparkSession, base: str) -> DataFrame:
    run = _Linked(spark, base)
    rows = run.active.select(F.col("event_ticker2").alias("ticker"), "title")
    return link.link_rows(rows, run.winners, run.opened, board.first_price_per_title(run.active), "ticker")


def _saved(spark: SparkSession, rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``rows`` as a Parquet and JSON-lines snapshot and return the saved Parquet table."""
    info = write_snapshot(rows, folder, name)
    return spark.read.parquet(info["parquet"])


def snapshot_link(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Active board markets linked to open listing events by stored vectors, with both venues' prices.

    The link table is saved as Parquet and JSON lines under ``out``; the saved table is returned.
    """
    return _saved(spark, _snapshot_link_rows(spark, base), out or scratch_dir(spark, "snapshot_link"), "links")


def snapshot_link_hashed(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The snapshot link with both sides encoded offline by the hashing encoder, saved like ``snapshot_link``."""
    le, be = _read(spark, base, T.LISTING_EVENTS, T.BOARD_EVENTS)
    return _saved(spark, link.snapshot_link_by_text(le, be), out or scratch_dir(spark, "snapshot_link_hashed"), "links")


def snapshot_link_by_id(spark: SparkSession, base: str) -> DataFrame:
    run = _Linked(spark, base)
    return link.link_by_id(run.active, run.winners, run.opened)


def gather_matches(spark: SparkSession, base: str) -> DataFrame:
    run = _Linked(spark, base)
    return link.gather_matches(run.active, run.winners, run.opened)


def title_fanout(spark: SparkSession, base: str) -> DataFrame:
    run = _Linked(spark, base)
    return link.title_fanout(run.winners, run.opened)


def link_fanout_stats(spark: SparkSession, base: str) -> DataFrame:
    run = _Linked(spark, base)
    return link.link_fanout_stats(run.active, run.winners, run.opened)


def link_score_bands(spark: SparkSession, base: str) -> DataFrame:
    return reports.score_bands(_Linked(spark, base).winners)


def approx_score_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return reports.score_quantiles(_Linked(spark, base).winners)


def link_confidence(spark: SparkSession, base: str) -> DataFrame:
    """How likely each market's winner is a real match, by how often meaningless vectors score as high."""
    run = _Linked(spark, base)
    return confidence.link_confidence(run.queries, run.candidates, run.winners)


def winner_load(spark: SparkSession, base: str) -> DataFrame:
    return reports.winner_load(_Linked(spark, base).winners)


def unmatched_listing_events(spark: SparkSession, base: str) -> DataFrame:
    run = _Linked(spark, base)
    return reports.unmatched_events(run.candidates, run.winners, listing.feed_rank(run.listing_events))


def series_link_coverage(spark: SparkSession, base: str) -> DataFrame:
    run = _Linked(spark, base)
    active = board.active_markets(board.flatten_markets(run.board_events, parent=("series_ticker",)))
    return reports.series_coverage(active, run.winners)


def mutual_best_links(spark: SparkSession, base: str) -> DataFrame:
    run = _Linked(spark, base)
    return reports.mutual_best(run.queries, run.candidates, run.winners)


def listing_self_nearest(spark: SparkSession, base: str) -> DataFrame:
    le, lv = _read(spark, base, T.LISTING_EVENTS, T.LISTING_VECTORS)
    return reports.self_nearest(link.candidate_vectors(listing.open_events(le), lv))


def link_date_gap(spark: SparkSession, base: str) -> DataFrame:
    return reports.date_gap(snapshot_link_by_id(spark, base))


def normalized_title_links(spark: SparkSession, base: str) -> DataFrame:
    run = _Linked(spark, base)
    return reports.title_links(run.active, run.opened, run.candidates, run.queries, run.winners)


def linked_event_groups(spark: SparkSession, base: str) -> DataFrame:
    run = _Linked(spark, base)
    return reports.event_groups(run.winners, run.candidates, run.opened)


def _snapshot_stages(spark: SparkSession, base: str) -> list[tuple[str, DataFrame]]:
    le, be = _read(spark, base, T.LISTING_EVENTS, T.BOARD_EVENTS)
    return [
        ("listing_open", listing.open_slim(le)),
        ("board_active", board.board_active_markets(be)),
        ("link", _snapshot_link_rows(spark, base)),
    ]


def table_stats(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the three snapshot stages and report (and log) each one's row and column counts."""
    folder = out or scratch_dir(spark, "snapshot")
    shapes = []
    for name, df in _snapshot_stages(spark, base):
        saved = write_snapshot(df, folder, name)
        log.info("snapshot table %s: %d rows x %d columns", name, saved["n_rows"], saved["n_columns"])
        shapes.append((name, saved["n_rows"], saved["n_columns"]))
    return spark.createDataFrame(shapes, "stage string, n_rows bigint, n_columns int")


def snapshot_file_sizes(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the three snapshot stages and report (and log) the rows and bytes of each saved copy."""
    folder = out or scratch_dir(spark, "snapshot_sizes")
    sizes = []
    for name, df in _snapshot_stages(spark, base):
        saved = write_snapshot(df, folder, name)
        for kind, rows in (("parquet", spark.read.parquet(saved["parquet"])), ("json", spark.read.text(saved["json"]))):
            n_rows, n_bytes = rows.count(), stored_bytes(spark, saved[kind])
            log.info("snapshot table %s as %s: %d rows, %d bytes", name, kind, n_rows, n_bytes)
            sizes.append((name, kind, n_rows, n_bytes))
    return spark.createDataFrame(sizes, "stage string, format string, n_rows bigint, n_bytes bigint")


def option_price_gaps(spark: SparkSession, base: str) -> DataFrame:
    """For each linked market, the matching option of its winner and the cost of buying opposite sides."""
    run = _Linked(spark, base)
    return options.option_price_gaps(run.active, run.winners, run.opened, _model_vectors(spark, base))


def listing_category_fill(spark: SparkSession, base: str) -> DataFrame:
    """A category for each open listing event, from the linked board markets where it has none."""
    run = _Linked(spark, base)
    return options.category_fill(run.active, run.winners, run.opened)


# ---------------------------------------------------------------- pretrained encoder


def _model_vectors(spark: SparkSession, base: str) -> link.AddVectors:
    return with_model_vectors(sentence_encoder(*_read(spark, base, T.ENCODER_VOCAB, T.ENCODER_WEIGHTS)))


def text_embedding_model(spark: SparkSession, base: str) -> DataFrame:
    """The vector of every distinct match text of both venues, by the pretrained sentence encoder."""
    return _model_vectors(spark, base)(match_texts(spark, base).select("text").distinct())


def snapshot_link_model(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The snapshot link with both sides encoded by the pretrained sentence encoder, saved like ``snapshot_link``."""
    le, be = _read(spark, base, T.LISTING_EVENTS, T.BOARD_EVENTS)
    rows = link.snapshot_link_by_text(le, be, _model_vectors(spark, base))
    return _saved(spark, rows, out or scratch_dir(spark, "snapshot_link_model"), "links")


def encoder_upgrade_changes(spark: SparkSession, base: str) -> DataFrame:
    """What the newest encoder would match each market text to, beside the one before; empty if there is only one."""
    vocab, weights = _read(spark, base, T.ENCODER_VOCAB, T.ENCODER_WEIGHTS)
    versions = model_versions(weights)[:2]
    new, old = (
        with_model_vectors(sentence_encoder(*[table.where(F.col("model_id") == version) for table in (vocab, weights)]))
        for version in (versions[0], versions[-1])
    )
    texts = match_texts(spark, base)
    return confidence.match_changes(texts if len(versions) == 2 else texts.limit(0), old, new)


# ---------------------------------------------------------------- landed pages


def _landings(spark: SparkSession, base: str, venue: str, store: str | None = None) -> pages.Landings:
    """A venue's landings; with a ``store`` folder that runs share, only those that landed since are read."""
    (raw,) = _read(spark, base, T.LISTING_PAGES if venue == pages.LISTING else T.BOARD_PAGES)
    if store is None:
        return pages.Landings(raw, venue)
    kept = PageStore(spark, store, venue)
    kept.add(raw, uuid.uuid4().hex)
    return kept.landings()


def listing_page_audit(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Verdict and acceptance of every listing landing; bad landings go to a quarantine table."""
    land = _landings(spark, base, pages.LISTING)
    folder = out or scratch_dir(spark, "listing_page_audit")
    land.quarantine(("ok", "empty")).write.mode("overwrite").parquet(f"{folder}/quarantine")
    return land.audit.select("page_id", "crawl_id", "page_no", "verdict", "n_events", "accepted")


def board_page_audit(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Verdict, last-page flag and acceptance of every board landing, quarantining the bad ones."""
    land = _landings(spark, base, pages.BOARD)
    folder = out or scratch_dir(spark, "board_page_audit")
    land.quarantine(("ok",)).write.mode("overwrite").parquet(f"{folder}/quarantine")
    return land.audit.select("page_id", "crawl_id", "page_no", "verdict", "n_events", "is_last", "accepted")


def crawl_health(spark: SparkSession, base: str) -> DataFrame:
    """How far each crawl of each venue got, where it broke and whether it is complete."""
    cols = ["venue", "crawl_id", "end_page", "first_gap", "pages_used", "complete", "events", "landings"]
    listing_progress = _landings(spark, base, pages.LISTING).progress.select(*cols)
    board_progress = _landings(spark, base, pages.BOARD).progress.select(*cols)
    return listing_progress.unionByName(board_progress)


def latest_complete_crawls(spark: SparkSession, base: str) -> DataFrame:
    """Per venue, the complete crawl with the largest crawl_id: the one the nightly run uses."""
    return pages.latest_complete_crawls(_landings(spark, base, pages.LISTING), _landings(spark, base, pages.BOARD))


def _incomplete_report(progress: DataFrame) -> DataFrame:
    return progress.where(~F.col("complete")).select(
        "crawl_id", "end_page", "first_gap", "pages_used",
        F.when(F.col("end_page").isNull(), F.lit("no_end_page")).otherwise(F.lit("truncated")).alias("problem"),
    )


def listing_crawl_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Open events of every listing crawl, saved slim as Parquet and JSON lines.

    Also writes the crawls that are truncated or lack an end page, and the landings that
    failed to parse, next to the snapshot. Returns the saved Parquet table.
    """
    land = _landings(spark, base, pages.LISTING)
    folder = out or scratch_dir(spark, "listing_crawl_ingest")
    rows = pages.listing_page_events(land.elements())
    write_snapshot(rows, folder, "listing_events", keep=pages.LISTING_INGEST_COLUMNS)
    _incomplete_report(land.progress).write.mode("overwrite").parquet(f"{folder}/incomplete_crawls")
    land.quarantine(("ok", "empty")).write.mode("overwrite").parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/listing_events.parquet")


def board_crawl_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Active markets of every board crawl, saved as Parquet and JSON lines (ISO times).

    Also writes the crawls that stop before their last page and quarantines bad landings.
    Returns the saved Parquet table.
    """
    land = _landings(spark, base, pages.BOARD)
    folder = out or scratch_dir(spark, "board_crawl_ingest")
    active = pages.board_page_markets(land.elements()).where(F.col("status") == board.ACTIVE_STATUS)
    write_snapshot(active, folder, "board_markets", keep=pages.BOARD_INGEST_COLUMNS)
    _incomplete_report(land.progress).write.mode("overwrite").parquet(f"{folder}/incomplete_crawls")
    land.quarantine(("ok",)).write.mode("overwrite").parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/board_markets.parquet")


def board_price_history(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Each board market's status and prices with the time they held; written as a table and returned."""
    path = f"{out or scratch_dir(spark, 'board_price_history')}/board_price_history.parquet"
    crawls.board_price_history(_landings(spark, base, pages.BOARD)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def board_absent_defaults(spark: SparkSession, base: str) -> DataFrame:
    """Every market of the used board pages with the venue's defaults for absent keys."""
    land = _landings(spark, base, pages.BOARD)
    return pages.board_page_markets(land.elements()).select(
        "crawl_id", "page_no", "event_pos", "market_pos", "title", "event_ticker", "category", "volume"
    )


# ---------------------------------------------------------------- nightly run


def _nightly_inputs(spark: SparkSession, base: str, store: str | None = None) -> nightly.NightlyInputs:
    return nightly.NightlyInputs(*[_landings(spark, base, venue, store) for venue in (pages.LISTING, pages.BOARD)])


def _vector_linker(spark: SparkSession, base: str):
    lv, mv = _read(spark, base, T.LISTING_VECTORS, T.MARKET_VECTORS)
    return lambda active, opened: link.link_by_vectors(active, opened, lv, mv, order=nightly.FEED_ORDER)


def nightly_snapshot(spark: SparkSession, base: str, out: str | None = None, store: str | None = None) -> DataFrame:
    """Ingest each venue's newest complete crawl, link by stored vectors and save the three tables.

    With a ``store`` folder that runs share, each run reads only the pages that landed since.
    """
    folder = out or scratch_dir(spark, "nightly_snapshot")
    return nightly.run_nightly(spark, _nightly_inputs(spark, base, store), _vector_linker(spark, base), folder)


def nightly_runs(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The nightly job date after date as pages landed, and what every run published."""
    lp, bp = _read(spark, base, T.LISTING_PAGES, T.BOARD_PAGES)
    return nightly.run_by_date(spark, lp, bp, _vector_linker(spark, base), out or scratch_dir(spark, "nightly_runs"))


def nightly_snapshot_hashed(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The nightly run with both sides encoded by the hashing encoder instead of stored vectors."""

    def linker(active, opened):
        return link.link_by_text(active, opened, order=nightly.FEED_ORDER)

    return nightly.run_nightly(spark, _nightly_inputs(spark, base), linker, out or scratch_dir(spark, "nightly_snapshot_hashed"))


# ---------------------------------------------------------------- crawl history


def board_state_upsert(spark: SparkSession, base: str, out: str | None = None, store: str | None = None) -> DataFrame:
    """Current state of every board market ticker; a run with the same ``out`` merges the crawls that are new or changed."""
    land = _landings(spark, base, pages.BOARD, store)
    return StateTable(spark, out or scratch_dir(spark, "board_state"), pages.BOARD).update(land)


def listing_state_upsert(spark: SparkSession, base: str, out: str | None = None, store: str | None = None) -> DataFrame:
    """Current state of every listing event id; a run with the same ``out`` merges the crawls that are new or changed."""
    land = _landings(spark, base, pages.LISTING, store)
    return StateTable(spark, out or scratch_dir(spark, "listing_state"), pages.LISTING).update(land)


def board_crawl_changes(spark: SparkSession, base: str) -> DataFrame:
    """Markets added, removed, re-statused or re-priced between consecutive complete board crawls."""
    land = _landings(spark, base, pages.BOARD)
    states = crawls.crawl_states(crawls.board_rows(land), "ticker", crawls.BOARD_STATE_FIELDS, crawls.BOARD_FEED)
    return crawls.board_changes(states, crawls.complete_crawl_pairs(land))


def listing_crawl_changes(spark: SparkSession, base: str) -> DataFrame:
    """Events added, removed, closed or changed between consecutive complete listing crawls."""
    land = _landings(spark, base, pages.LISTING)
    states = crawls.crawl_states(crawls.listing_rows(land), "id", crawls.LISTING_STATE_FIELDS, crawls.LISTING_FEED)
    return crawls.listing_changes(states, crawls.complete_crawl_pairs(land))


def duplicate_landings(spark: SparkSession, base: str) -> DataFrame:
    """Pages landed well more than once: count, time span and whether the copies agree."""
    listing_dupes = crawls.duplicate_landings(_landings(spark, base, pages.LISTING), ("ok", "empty"))
    board_dupes = crawls.duplicate_landings(_landings(spark, base, pages.BOARD), ("ok",))
    return listing_dupes.unionByName(board_dupes)


def listing_drift_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Listing events served more than once within a crawl (offset drift) and whether copies differ."""
    return crawls.drift_repeats(_landings(spark, base, pages.LISTING))


# ---------------------------------------------------------------- served schema, snapshots on disk


def listing_key_profile(spark: SparkSession, base: str) -> DataFrame:
    """Which top-level keys the listing feed's events carry, how often null, and their JSON types."""
    land = _landings(spark, base, pages.LISTING)
    return pages.key_profile(pages.listing_page_events(land.elements(), open_only=False))


def listing_records_infer(spark: SparkSession, base: str) -> DataFrame:
    """The listing feed's events as a table whose columns are the union of all served keys."""
    land = _landings(spark, base, pages.LISTING)
    return pages.infer_records(pages.listing_page_events(land.elements(), open_only=False))


def listing_snapshot_write(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Save the open listing events (slim) as Parquet (tags as JSON text) and as JSON lines.

    Both copies replace any earlier ones; the Parquet copy is returned, ``tags`` as ``tags_json``.
    """
    (events,) = _read(spark, base, T.LISTING_EVENTS)
    folder = out or scratch_dir(spark, "listing_snapshot")
    info = write_snapshot(listing.open_slim(events), folder, "listing_events")
    return spark.read.parquet(info["parquet"]).withColumnRenamed("tags", "tags_json")


def snapshot_reload(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the link table as JSON lines (ISO times to the millisecond) and load it back typed."""
    folder = out or scratch_dir(spark, "snapshot_reload")
    path = f"{folder}/links.json"
    write_json_lines(_snapshot_link_rows(spark, base), path)
    return read_snapshot_json(spark, path, link.LINK_SCHEMA)


def winner_changes(spark: SparkSession, base: str) -> DataFrame:
    """Board markets whose winning listing event changed between consecutive complete listing crawls."""
    be, mv, lv = _read(spark, base, T.BOARD_EVENTS, T.MARKET_VECTORS, T.LISTING_VECTORS)
    land = _landings(spark, base, pages.LISTING)
    queries = link.query_vectors(board.board_active_markets(be), mv)
    winners = history.winners_per_listing_crawl(spark, land, queries, lv)
    return history.winner_changes(land, winners)


def link_backfill(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Link every complete board crawl to the newest complete listing crawl started no later.

    The history is written partitioned by board crawl below ``out``; a rerun resumes with
    the board crawls not yet written.
    """
    lp, bp, lv, mv = _read(spark, base, T.LISTING_PAGES, T.BOARD_PAGES, T.LISTING_VECTORS, T.MARKET_VECTORS)
    return history.link_backfill(spark, lp, bp, lv, mv, out or scratch_dir(spark, "link_backfill"))


def link_change_feed(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """What each board crawl adds to and removes from the link table, one partition per board crawl.

    Writing the changes of a board crawl again replaces its partition.
    """
    folder = out or scratch_dir(spark, "link_change_feed")
    rows = link_backfill(spark, base, folder)
    changes = history.link_changes(_landings(spark, base, pages.BOARD), spark.read.parquet(f"{folder}/pairs"), rows)
    path, schema = f"{folder}/changes", f"board_crawl_id bigint, prev_board_crawl_id bigint, {link.LINK_SCHEMA}, n_change bigint"
    changes.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("board_crawl_id").parquet(path)
    return read_or_empty(spark, path, schema)


def linked_price_series(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Both venues' prices of each linked question over time; written as a table and returned."""
    lv, mv = _read(spark, base, T.LISTING_VECTORS, T.MARKET_VECTORS)
    series = history.linked_price_series(_landings(spark, base, pages.BOARD), _landings(spark, base, pages.LISTING), lv, mv)
    path = f"{out or scratch_dir(spark, 'linked_price_series')}/linked_price_series.parquet"
    series.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- streams


def streaming_board_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Active markets of every board crawl, maintained from a stream of landings."""
    return landing_streams.board_ingest_stream(spark, base, out or scratch_dir(spark, "board_ingest_stream"))


def resumable_listing_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Open events of every listing crawl, ingested incrementally; rerun with the same ``out`` to resume."""
    return landing_streams.listing_ingest_stream(spark, base, out or scratch_dir(spark, "listing_ingest_stream"))


def streaming_crawl_health(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Crawl health of both venues, updated as their landings stream in."""
    return landing_streams.crawl_health_stream(spark, base, out or scratch_dir(spark, "crawl_health_stream"))


def streaming_board_state(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Board current-state table (one row per ticker) kept up to date from streamed landings."""
    return landing_streams.state_stream(spark, base, pages.BOARD, out or scratch_dir(spark, "board_state_stream"))


def streaming_listing_state(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Listing current-state table (one row per event id) kept up to date from streamed landings."""
    return landing_streams.state_stream(spark, base, pages.LISTING, out or scratch_dir(spark, "listing_state_stream"))


def streaming_vector_upsert(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The usable-vector store per market ticker, merged as vectors stream in."""
    return stores.vector_store_stream(spark, base, out or scratch_dir(spark, "vector_store_stream"))


def streaming_snapshot_link(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Board events arriving as a stream, linked against the static listing snapshot."""
    le, lv, mv = _read(spark, base, T.LISTING_EVENTS, T.LISTING_VECTORS, T.MARKET_VECTORS)
    return stores.link_stream(spark, base, le, lv, mv, out or scratch_dir(spark, "link_stream"))


def approx_nearest_listing_event(spark: SparkSession, base: str) -> DataFrame:
    """Approximate top-1 join (inverted lists, exact re-scoring) for catalogues too large for the exact one."""
    le, be, lv, mv = _read(spark, base, T.LISTING_EVENTS, T.BOARD_EVENTS, T.LISTING_VECTORS, T.MARKET_VECTORS)
    queries = link.query_vectors(board.board_active_markets(be), mv)
    candidates = link.candidate_vectors(listing.open_events(le), lv)
    found = approx_nearest(queries, candidates, query_key="ticker", candidate_key="id", tie_order=feed_order_columns("id"))
    return found.select("ticker", F.col("winner").alias("winner_id"), "score")


def incremental_link(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Winners kept current as vectors arrive in daily batches; rerun with the same ``out`` to resume."""
    le, be, lv, mv = _read(spark, base, T.LISTING_EVENTS, T.BOARD_EVENTS, T.LISTING_VECTORS, T.MARKET_VECTORS)
    tickers = board.board_active_markets(be).select(F.col("event_ticker2").alias("ticker")).where(F.col("ticker").isNotNull())
    ids = listing.open_events(le).select("id").where(F.col("id").isNotNull())
    return incremental.run_incremental(spark, tickers, ids, lv, mv, out or scratch_dir(spark, "incremental_link"))
