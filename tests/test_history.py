"""Runs over landed pages from day to day; all pages and vectors are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from crosslink import jobs
from crosslink.functions.order import numeric_id
from crosslink.plans import link
from crosslink.sources import pages as P

LISTING = "page_id bigint, crawl_id bigint, page_no bigint, request_offset bigint, fetched_at timestamp, http_status int, body string"
BOARD = LISTING.replace("request_offset bigint", "request_cursor string")


def _event(id, title, **more):
    return {"id": id, "title": title, "closed": False, "tags": [{"id": "1", "label": "wét"}], "markets": [{"id": f"m{id}", "question": "?", "bestBid": 0.4}], **more}


def _page(page_id, crawl, page_no, day, hour, body, status=200):
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    return (page_id, crawl, page_no, None, dt.datetime(2026, 3, day, hour), status, text)


def _board(bid):
    market = {"ticker": "W-1", "status": "active", "yes_bid_dollars": bid, "volume": 3}
    return {"events": [{"event_ticker": "W", "series_ticker": "S", "title": "Wet?", "markets": [market, {"ticker": "W-2", "status": "closed"}]}], "cursor": ""}


REPEATED_KEY = json.dumps([_event("12", "Storm"), _event("10", "Rain")]).replace('"closed"', '"closed": true, "closed"', 1)
LISTING_PAGES = [
    _page(1, 1, 0, 1, 2, [_event("10", "Rain"), _event("11", "Snow"), _event("9", "Old", closed=True)]), _page(2, 1, 1, 1, 2, []),
    _page(3, 2, 0, 2, 2, REPEATED_KEY), _page(4, 2, 1, 2, 2, []), _page(5, 3, 0, 4, 2, None, 502),
]
BOARD_PAGES = [_page(1, 1, 0, 1, 3, _board("0.3")), _page(2, 2, 0, 2, 3, json.dumps(_board("0.5")).replace('"cursor"', '"cursor": "x", "cursor"'))]


@pytest.fixture
def landed(spark, tmp_path):
    """Writes a folder of tables with the given pages."""
    at = dt.datetime(2026, 1, 1)
    vector = lambda *x: [float(v) for v in x] + [0.0] * (64 - len(x))
    listing = [(key, "text-encoder-v2", at, v) for key, v in {"10": vector(3, 4), "11": vector(0, 1), "12": vector(1, 0), "13": vector(1, 0)}.items()]
    market = [("W-1", "S", "text-encoder-v2", at, vector(1, 0))]

    def write(name, listing_pages, board_pages):
        tables = {
            "listing_pages": (listing_pages, LISTING), "board_pages": (board_pages, BOARD),
            "listing_vectors": (listing, "id string, model string, encoded_at timestamp, v array<float>"),
            "market_vectors": (market, "ticker string, series_ticker string, model string, encoded_at timestamp, v array<float>"),
        }
        for table, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}/{table}.parquet")
        return f"{tmp_path}/{name}"

    return write


def _links(rows):
    return sorted((r.kalshi_title, r.matched_polymarket, r.poly_market_id, r.kalshi_yes_bid_dollars) for r in rows.collect())


def test_nightly_run_reads_new_landings_only(spark, landed, tmp_path):
    first = landed("first", LISTING_PAGES[:2], BOARD_PAGES[:1])
    store, out = f"{tmp_path}/store", f"{tmp_path}/out"
    assert _links(jobs.nightly_snapshot(spark, first, f"{tmp_path}/day1", store)) == [("Wet?", "Rain", "m10", "0.3")]
    # What was read before is no longer readable; a second run doesn't look at it.
    lost = lambda rows: [(*row[:-1], "lost") for row in rows]
    second = landed("second", lost(LISTING_PAGES[:2]) + LISTING_PAGES[2:], lost(BOARD_PAGES[:1]) + BOARD_PAGES[1:])
    assert _links(jobs.nightly_snapshot(spark, second, out, store)) == [("Wet?", "Storm", "m12", "0.5")]
    opened = spark.read.parquet(f"{out}/listing_events.parquet").collect()
    assert {(r.id, r.title, r.closed) for r in opened} == {("12", "Storm", False), ("10", "Rain", False)}
    assert all(json.loads(r.tags) == [{"id": "1", "label": "wét"}] for r in opened)
    assert [r.tags[0].label for r in spark.read.json(f"{out}/listing_events.json").collect()] == ["wét", "wét"]
    markets = spark.read.parquet(f"{out}/board_markets.parquet").collect()
    assert [(r.event_ticker, r.event_ticker2, r.status, r.volume) for r in markets] == [("W", "W-1", "active", 3)]
    assert {(r.venue, r.crawl_id) for r in spark.read.parquet(f"{out}/crawls_used").collect()} == {("listing", 2), ("board", 2)}


def test_nightly_run_by_hashed_texts(spark, landed):
    pages = [_page(1, 1, 0, 1, 2, [_event("10", "Dry night"), _event("9", "Wet day?")]), _page(2, 1, 1, 1, 2, [])]
    assert _links(jobs.nightly_snapshot_hashed(spark, landed("texts", pages, BOARD_PAGES[:1]))) == [("Wet?", "Wet day?", "m9", "0.3")]


def test_runs_by_date_resume(spark, landed, tmp_path):
    base, out = landed("all", LISTING_PAGES, BOARD_PAGES), f"{tmp_path}/runs"
    day = lambda n: dt.date(2026, 3, n)
    wanted = [(day(1), 3, 1, 1, 2, 1, 1), (day(2), 3, 2, 2, 2, 1, 1), (day(4), 1, 2, 2, 2, 1, 1)]
    part = landed("part", LISTING_PAGES[:2], BOARD_PAGES[:1])
    assert sorted(tuple(r) for r in jobs.nightly_runs(spark, part, out).collect()) == wanted[:1]
    assert sorted(tuple(r) for r in jobs.nightly_runs(spark, base, out).collect()) == wanted
    assert sorted(tuple(r) for r in jobs.nightly_runs(spark, base, out).collect()) == wanted
    assert _links(spark.read.parquet(f"{out}/runs/run_date=2026-03-01/links.parquet")) == [("Wet?", "Rain", "m10", "0.3")]
    board_only = landed("board", [_page(1, 1, 0, 1, 1, "broken")], BOARD_PAGES[:1])
    assert [tuple(r) for r in jobs.nightly_runs(spark, board_only).collect()] == [(day(1), 2, None, 1, 0, 1, 0)]


def test_history_follows_late_crawls_and_tells_changes(spark, landed, tmp_path):
    base, out = landed("all", LISTING_PAGES, BOARD_PAGES), f"{tmp_path}/history"
    rows = lambda found: {(r.board_crawl_id, r.listing_crawl_id, r.matched_polymarket) for r in found.collect()}
    assert rows(jobs.link_backfill(spark, base, out)) == {(1, 1, "Rain"), (2, 2, "Storm")}
    late = [_page(6, 4, 0, 2, 2, [_event("13", "Flood")]), _page(7, 4, 1, 2, 2, [])]
    more = landed("late", LISTING_PAGES + late, BOARD_PAGES)
    assert rows(jobs.link_backfill(spark, more, out)) == {(1, 1, "Rain"), (2, 4, "Flood")}
    for _ in range(2):
        changes = jobs.link_change_feed(spark, more, out).collect()
        assert {(r.board_crawl_id, r.prev_board_crawl_id, r.matched_polymarket, r.n_change) for r in changes} == {
            (1, None, "Rain", 1), (2, 1, "Rain", -1), (2, 1, "Flood", 1)
        }
        assert len(changes) == 3 and changes[0].__fields__ == ["board_crawl_id", "prev_board_crawl_id", *link.LINK_COLUMNS, "n_change"]


def test_state_table_merges_new_and_changed_crawls(spark, landed, tmp_path):
    folders = {"out": f"{tmp_path}/state", "store": f"{tmp_path}/store"}
    run = lambda name, rows, **more: {
        r.id: (r.title, r.closed, r.first_crawl_id, r.last_crawl_id, r.n_crawls)
        for r in jobs.listing_state_upsert(spark, landed(name, rows, BOARD_PAGES), **more).collect()
    }
    first = {"10": ("Rain", False, 1, 1, 1), "11": ("Snow", False, 1, 1, 1), "9": ("Old", True, 1, 1, 1)}
    assert run("one", LISTING_PAGES[:2], **folders) == first
    second = {**first, "12": ("Storm", False, 2, 2, 1), "10": ("Rain", False, 1, 2, 2)}
    assert run("two", LISTING_PAGES, **folders) == second
    assert run("two again", LISTING_PAGES, **folders) == second
    # The page of crawl 2 lands anew without event 10, whose older state counts again, and 12 leaves.
    late = LISTING_PAGES + [_page(8, 2, 0, 5, 1, [_event("13", "Hail"), _event("11", "Sleet")])]
    third = {**first, "13": ("Hail", False, 2, 2, 1), "11": ("Sleet", False, 1, 2, 2)}
    assert run("late", late, **folders) == third == run("afresh", late)
    # A page of the oldest crawl lands anew; newer crawls keep their say.
    older = late + [_page(9, 1, 0, 6, 1, [_event("11", "Slush"), _event("9", "Older")])]
    fourth = {"13": third["13"], "11": third["11"], "9": ("Older", False, 1, 1, 1)}
    assert run("older", older, **folders) == fourth == run("older afresh", older)


def test_price_series(spark, landed):
    quoted = lambda id, bid, ask, **more: _event(id, "t", **{"markets": [{"id": "m", "bestBid": bid, "bestAsk": ask}], **more})
    listing = [
        _page(1, 1, 0, 1, 2, [quoted("10", 0.4, "0.5"), quoted("11", 1, 1)]), _page(2, 1, 1, 1, 2, []),
        _page(3, 2, 0, 2, 2, [quoted("10", 0.1, None, closed=True)]), _page(4, 2, 1, 2, 2, []), _page(5, 3, 0, 2, 3, [quoted("12", 1, 1)]),
    ]
    offer = lambda bid, ask, status="active": {"events": [{"markets": [{"ticker": "W-1", "status": status, "yes_bid_dollars": bid, "yes_ask_dollars": ask}]}]}
    board = [_page(1, 1, 0, 1, 1, offer("0.3", "0.4")), _page(2, 2, 0, 1, 5, offer("0.5", "0.6", "closed")), _page(3, 3, 0, 3, 1, offer("x", "0.6")), _page(4, 4, 0, 4, 1, {"events": [], "cursor": None})]
    at = lambda day, hour: dt.datetime(2026, 3, day, hour)
    # Event 12 is only in a crawl that never ended; before the first listing crawl nothing can be compared.
    assert sorted(tuple(r) for r in jobs.linked_price_series(spark, landed("series", listing, board)).collect()) == [
        ("W-1", at(1, 2), "10", 1, 1, 0.35, 0.45, -0.1), ("W-1", at(1, 5), "10", 2, 1, 0.55, 0.45, 0.1),
        ("W-1", at(2, 2), "10", 2, 2, 0.55, None, None), ("W-1", at(3, 1), "10", 3, 2, None, None, None),
    ]


def test_second_reader(spark, monkeypatch):
    twice = '{"id": "1", "id": "2", "closed": false, "title": "é \\ud83d\\ude00", "volume": 1e400}'
    bodies = [f"[{twice}, 5]", '{"a": 1, "a": 2}', '{"a": 1, "a": 2', f'{{"events": [{twice}], "events": null}}', '[{"a": NaN, "a": 1}]', "[]"]
    pages = spark.createDataFrame([_page(i, i, 0, 1, 1, body) for i, body in enumerate(bodies)], LISTING)
    land = P.Landings(pages, P.LISTING)
    assert {r.page_id: (r.verdict, r.n_events) for r in land.audit.collect()} == {
        0: ("ok", 2), 1: ("wrong_shape", None), 2: ("bad_json", None), 3: ("wrong_shape", None), 4: ("bad_json", None), 5: ("empty", 0)
    }
    found = P.listing_page_events(land.elements()).collect()
    assert [(r.event_pos, r.id, r.title, r.volume) for r in found] == [(0, "2", "é \U0001f600", None)]
    board = P.Landings(pages, P.BOARD).audit.collect()
    assert {r.page_id: r.verdict for r in board} == {0: "wrong_shape", 1: "no_keys", 2: "bad_json", 3: "ok", 4: "bad_json", 5: "wrong_shape"}


def test_records_with_differing_keys_and_types(spark):
    body = [{"id": "1", "a": 1, "closed": False}, {"id": 2, "b": {"c": None, "d": [1]}}, {"a": 2.5}, 7]
    land = P.Landings(spark.createDataFrame([_page(1, 1, 0, 1, 1, body), _page(2, 1, 1, 1, 1, [])], LISTING), P.LISTING)
    found = P.infer_records(P.listing_page_events(land.elements(), open_only=False)).orderBy("event_pos")
    assert sorted(found.columns) == sorted(["crawl_id", "page_no", "event_pos", "id", "a", "b", "closed"])
    served = P.listing_page_events(land.elements(), open_only=False)
    assert {r.key_name: tuple(r)[1:] for r in P.key_profile(served).collect()} == {
        "id": (2, 0, ["number", "string"]), "a": (2, 0, ["number"]), "closed": (1, 0, ["boolean"]), "b": (1, 0, ["object"])
    }
    rows = found.collect()
    assert [r.a and float(r.a) for r in rows] == [1.0, None, 2.5] and [r.closed for r in rows] == [False, None, None]
    assert rows[0].b is None and [str(x) for x in rows[1].b.d] == ["1"]


def test_only_whole_decimal_ids_are_numbers(spark):
    ids = ["12", "12\n", " 12", "1.2", "-3", "007", "99999999999999999999", "", None]
    found = spark.createDataFrame([(i,) for i in ids], "id string").select(numeric_id(F.col("id")).alias("n")).collect()
    assert [r.n for r in found] == [12, None, None, None, -3, 7, None, None, None]
