"""The link table over a handful of rows that are made up for the test.

Vectors are stored for every text that an encoder would see. They differ in length, so a
plain dot product would choose wrongly.
"""

from __future__ import annotations

import datetime as dt

import pytest

from crosslink.operators.vectors import audit_vectors
from crosslink.plans import link, reports
from crosslink.plans.board import active_markets, board_active_markets, flatten_markets
from crosslink.plans.listing import event_versions, feed_rank, market_flatten, open_events

MARKET = "struct<id:string,question:string,outcomePrices:string,lastTradePrice:double,bestBid:double,bestAsk:double,volume:string>"
LISTING = (
    "id string, slug string, title string, description string, startDate string, endDate string, volume double, liquidity double, "
    f"active boolean, closed boolean, category string, tags array<struct<id:string,label:string>>, markets array<{MARKET}>"
)
BOARD_MARKET = (
    "struct<ticker:string,status:string,rules_primary:string,yes_sub_title:string,expiration_time:string,expected_expiration_time:string,"
    "yes_bid_dollars:string,yes_ask_dollars:string,no_bid_dollars:string,no_ask_dollars:string,volume:bigint>"
)
BOARD = (
    "event_ticker string, series_ticker string, title string, sub_title string, category string, mutually_exclusive boolean, "
    f"feed_pos bigint, markets array<{BOARD_MARKET}>"
)


def _event(id, title, markets, closed=False):
    quotes = markets and [(m, f"question {m}", None, None, None, None, None) for m in markets]
    return (id, None, title, None, None, None, None, None, True, closed, None, None, quotes)


def _board(pos, ticker, title, markets):
    quotes = [(t, status, None, None, None, None, bid, None, None, None, 1) for t, status, bid in markets]
    return (ticker, "S", title, None, None, True, pos, quotes)


@pytest.fixture
def tables(spark):
    listing = [
        _event("106", "Rate cut", ["m1", "m2"]), _event("105", "Rate cut", ["m3"]), _event("104", "Cup winner", []),
        _event("103", None, ["m4"]), _event("102", "Moon landing", None), _event("101", "Interest cut", ["m5"]),
        _event("100", "Old event", ["m6"], closed=True),
    ]
    board = [
        _board(0, "MAR", "Rates lower?", [("MAR-0", "settled", "0.0100"), ("MAR-25", "active", "0.3900"), ("MAR-50", "active", "0.0500")]),
        _board(1, "CUP", "Who wins?", [("CUP-A", "active", "0.2000")]),
        _board(2, "SNOW", None, [("SNOW-1", "active", "0.0200")]),
        _board(3, "MOON", "", [("MOON-1", "active", None)]),
        _board(4, "JUN", "Rates lower?", [("JUN-25", "active", "0.6800"), ("JUN-X", "", None)]),
    ]
    vectors = {"106": (1, 0, 0, 0), "105": (3, 4, 0, 0), "104": (0, 1, 0, 0), "103": (0, 0, 1, 0), "102": (0, 0, 0, 1), "101": (2, 0, 0, 0), "100": (9, 0, 9, 0)}
    asked = {"MAR-25": (1, 0, 0, 0), "MAR-50": (4, 0, 3, 0), "CUP-A": (0, 1, 0, 0), "SNOW-1": (0, 0, 1, 0), "MOON-1": (0, 0, 3, 4), "JUN-25": (3, 4, 0, 0)}
    at = dt.datetime(2026, 1, 1)
    stored = lambda rows, *more: [(key, *more, "text-encoder-v2", at, [float(x) for x in v] + [0.0] * 60) for key, v in rows.items()]
    return (
        spark.createDataFrame(listing, LISTING),
        spark.createDataFrame(board, BOARD),
        spark.createDataFrame(stored(vectors), "id string, model string, encoded_at timestamp, v array<float>"),
        spark.createDataFrame(stored(asked, "S"), "ticker string, series_ticker string, model string, encoded_at timestamp, v array<float>"),
    )


@pytest.mark.parametrize("strategy", ["broadcast", "blocked"])
def test_link_rows(tables, strategy):
    found = link.snapshot_link(*tables, strategy=strategy).collect()
    rows = sorted((str(r.kalshi_title), str(r.matched_polymarket), r.poly_market_id, r.kalshi_market_id, r.kalshi_yes_bid_dollars) for r in found)
    # Every market of a title carries the title's first price and meets every event of its winner's
    # title; winners without markets give no row; a missing title is a title like any other.
    assert rows == sorted(
        [("Rates lower?", "Rate cut", m, "MAR", "0.3900") for m in ("m1", "m3") for _ in range(3)] + [("None", "None", "m4", "SNOW", "0.0200")]
    )


def test_link_by_id_keeps_each_markets_own_price(tables):
    found = link.snapshot_link_by_id(*tables).collect()
    assert {(r.event_ticker2, r.winner_id, round(r.score, 6), r.poly_market_id, r.kalshi_yes_bid_dollars) for r in found} == {
        ("MAR-25", "106", 1.0, "m1", "0.3900"), ("MAR-50", "106", 0.8, "m1", "0.0500"),
        ("SNOW-1", "103", 1.0, "m4", "0.0200"), ("JUN-25", "105", 1.0, "m3", "0.6800"),
    }


def test_views_of_a_winner_with_two_titles(spark, tables):
    listing, board, listing_vectors, market_vectors = tables
    # An event is served twice, under another title the second time.
    listing = listing.union(spark.createDataFrame([_event("106", "Rates fall", ["m1"]), _event("106", "Rates fall", ["m1"])], LISTING))
    active, opened = board_active_markets(board), open_events(listing)
    winners = link.nearest_listing_event(listing, board, listing_vectors, market_vectors)
    found = sorted((r.feed_pos, r.market_pos, str(r.kalshi_title), str(r.matched_polymarket)) for r in link.gather_matches(active, winners, opened).collect())
    assert found == [
        (0, 1, "Rates lower?", "Rate cut"), (0, 1, "Rates lower?", "Rates fall"), (0, 2, "Rates lower?", "Rate cut"), (0, 2, "Rates lower?", "Rates fall"),
        (1, 0, "Who wins?", "Cup winner"), (2, 0, "None", "None"), (3, 0, "", "Moon landing"), (4, 0, "Rates lower?", "Rate cut"),
    ]
    fanout = {(r.ticker, r.winner_id, r.joined_id, r.n_markets) for r in link.title_fanout(winners, opened).collect()}
    assert {row for row in fanout if row[0] in ("MAR-25", "CUP-A", "MOON-1")} == {
        ("MAR-25", "106", "106", 2), ("MAR-25", "106", "105", 1), ("MAR-25", "106", "106", 1), ("CUP-A", "104", "104", 0), ("MOON-1", "102", "102", None)
    }
    stats = {(r.feed_pos, r.market_pos): (r.n_titles, r.n_rows, r.n_events) for r in link.link_fanout_stats(active, winners, opened).collect()}
    assert stats == {(0, 1): (2, 4, 2), (0, 2): (2, 4, 2), (1, 0): (1, 0, 0), (2, 0): (1, 1, 1), (3, 0): (1, 0, 0), (4, 0): (1, 2, 2)}


def test_reports_over_winners(spark, tables):
    listing, board, listing_vectors, market_vectors = tables
    active, opened, winners = board_active_markets(board), open_events(listing), link.nearest_listing_event(*tables)
    queries, candidates = link.query_vectors(active, market_vectors), link.candidate_vectors(opened, listing_vectors)
    rows = lambda found: {tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in found.collect()}
    assert rows(winners) == {
        ("MAR-25", "106", 1.0), ("MAR-50", "106", 0.8), ("CUP-A", "104", 1.0), ("SNOW-1", "103", 1.0), ("MOON-1", "102", 0.8), ("JUN-25", "105", 1.0)
    }
    assert rows(reports.winner_load(winners)) == {("106", 2, 1.0, 0.8), ("104", 1, 1.0, 1.0), ("103", 1, 1.0, 1.0), ("102", 1, 0.8, 0.8), ("105", 1, 1.0, 1.0)}
    assert rows(reports.unmatched_events(candidates, winners, feed_rank(listing))) == {("101", 6)}
    # Event 101 is nearest to MAR-25 too, but that market chose 106.
    assert rows(reports.mutual_best(queries, candidates, winners)) == rows(winners) - {("MAR-50", "106", 0.8)}
    series = active_markets(flatten_markets(board, parent=("series_ticker",)))
    assert rows(reports.series_coverage(series, winners.where("ticker != 'CUP-A'"))) == {("S", 6, 5, 4)}
    groups = {r.node: (r.group_id, r.group_size) for r in reports.event_groups(winners, candidates, opened).collect()}
    rates = dict.fromkeys(("B:MAR-25", "B:MAR-50", "B:JUN-25", "L:105", "L:106"), ("B:JUN-25", 5))  # 105 and 106 share a title
    pairs = {node: (f"B:{b}", 2) for b, event in (("CUP-A", "104"), ("SNOW-1", "103"), ("MOON-1", "102")) for node in (f"B:{b}", f"L:{event}")}
    assert groups == {**rates, **pairs, "L:101": ("L:101", 1)}


def test_score_summaries(spark):
    scores = [1.0, 0.95, 0.85, 0.05, -0.05, -1.0, 1.0000001, 0.85]
    winners = spark.createDataFrame([(str(i), "w", s) for i, s in enumerate(scores)], "ticker string, winner_id string, score double")
    bands = {r.band_low: (r.markets, r.share, r.cum_share) for r in reports.score_bands(winners).collect()}
    assert bands == {0.9: (3, 0.375, 0.375), 0.8: (2, 0.25, 0.625), 0.0: (1, 0.125, 0.75), -0.1: (1, 0.125, 0.875), -1.0: (1, 0.125, 1.0)}
    many = spark.range(1000).selectExpr("cast(id as string) ticker", "'w' winner_id", "id / 1000D score")
    found = reports.score_quantiles(many).collect()
    assert [r.q for r in found] == reports.QUANTILES and all(r.n == 1000 and abs(r.score_at - r.q) <= 0.01 for r in found)
    assert reports.score_quantiles(many.limit(0)).count() == 0


def test_date_gaps(spark):
    at = dt.datetime(2026, 3, 1, 23, 30)
    ends = {"a": "2026-03-02", "b": "2026-03-01T23:00:00-02:00", "c": "2026-02-27T00:00:00Z", "d": "soon", "e": None}
    rows = spark.createDataFrame([(k, "w", 1.0, at, end) for k, end in ends.items()] + [("f", "w", 1.0, None, "2026-03-02")],
                                 "event_ticker2 string, winner_id string, score double, kalshi_expiration_time timestamp, poly_endDate string")
    found = {r.event_ticker2: (str(r.end_date), r.gap_days) for r in reports.date_gap(rows).collect()}
    assert found == {"a": ("2026-03-02", 1), "b": ("2026-03-02", 1), "c": ("2026-02-27", -2), "d": ("None", None), "e": ("None", None), "f": ("2026-03-02", None)}


def test_vector_reports(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    vector = lambda *x: [float(v) for v in x] + [0.0] * (64 - len(x))
    model = "text-encoder-v2"
    listing = spark.createDataFrame([
        ("1", model, day(3), vector(3, 4)), ("1", model, day(2), vector(1, 0)), ("1", model, day(2), vector(0, 1)), ("1", model, day(1), vector(1, 1)),
        ("2", model, day(1), None), ("2", "text-encoder-v1", day(2), vector(1)), ("4", model, day(1), vector(1)), ("4", model, day(1), vector(2)),
    ], "id string, model string, encoded_at timestamp, v array<float>")
    market = spark.createDataFrame([("A", model, day(1), [1.0]), ("B", model, day(1), vector(1))], "ticker string, model string, encoded_at timestamp, v array<float>")
    keys = lambda *names: spark.createDataFrame([(n,) for n in names], "item_key string")
    lacking = {tuple(r) for r in reports.missing_vectors(keys("1", "2", "3"), keys("A", "B", "C"), listing, market).collect()}
    assert lacking == {("listing", "2", "unusable"), ("listing", "3", "absent"), ("market", "A", "unusable"), ("market", "C", "absent")}
    # Of two vectors made at the same time the smaller counts; one as new as the usable vector is no earlier one.
    drift = [(r.item_key, r.current_at, r.previous_at, round(r.cosine, 6)) for r in reports.reencode_drift(audit_vectors(listing, "listing", "id")).collect()]
    assert drift == [("1", day(3), day(2), 0.8)]


def test_flattened_and_repeated_events(spark, tables):
    quote = lambda prices, volume: ("m", "q", prices, None, 0.25, None, volume)
    event = lambda id, volume, markets, closed=False: (id, None, "t", None, None, None, volume, None, True, closed, None, None, markets)
    listing = spark.createDataFrame([
        event("1", 2.0, [quote('["0.4", 0.6]', "12.5"), quote('["x"]', "n/a"), quote("0.4", None)]), event("1", 1.0, None), event("1", 2.0, None), event("1", 2.0, None),
        event("2", None, [quote("[", "1")], closed=True), event("3", None, []),
    ], LISTING)
    found = sorted((r.id, r.market_pos, r.market_id, r.yes_price, r.no_price, r.bestBid, r.volume) for r in market_flatten(listing).collect())
    assert found == [("1", 0, "m", 0.4, 0.6, 0.25, 12.5), ("1", 1, "m", None, None, 0.25, None), ("1", 2, "m", None, None, 0.25, None)]
    assert [tuple(r) for r in event_versions(listing).collect()] == [("1", 4, 3, [1.0, 2.0])]
    flat = {(r.feed_pos, r.market_pos): (r.event_ticker, r.title, r.event_ticker2, r.status, r.yes_bid_dollars) for r in flatten_markets(tables[1]).collect()}
    assert len(flat) == 8
    assert flat[0, 0] == ("MAR", "Rates lower?", "MAR-0", "settled", "0.0100") and flat[4, 1] == ("JUN", "Rates lower?", "JUN-X", "", None)


def test_link_by_hashed_texts(spark):
    listing = spark.createDataFrame([_event("1", "Storm in June", ["m1"]), _event("2", "Rain in May", ["m2"]), _event("3", "Storm in June", ["m3"], closed=True)], LISTING)
    board = spark.createDataFrame([_board(0, "A", "Will a storm hit in June?", [("A-1", "active", "0.1")]), _board(1, "B", "May: rain", [("B-1", "active", None), ("B-2", "closed", None)])], BOARD)
    found = {(r.kalshi_title, r.matched_polymarket, r.poly_market_id, r.kalshi_yes_bid_dollars) for r in link.snapshot_link_by_text(listing, board).collect()}
    assert found == {("Will a storm hit in June?", "Storm in June", "m1", "0.1"), ("May: rain", "Rain in May", "m2", None)}
