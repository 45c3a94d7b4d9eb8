"""Title normalization and the title-baseline link on made-up titles (the test tables share none)."""

from __future__ import annotations

import unicodedata

from crosslink.functions.text import normalized_title
from crosslink.plans.reports import title_links

# Made-up titles for the test: case, padding, inner spaces, composed vs decomposed accents, emoji.
BOARD = [
    ("T1", "  Will  Café   open? "),
    ("T2", "WILL CAFÉ OPEN?"),
    ("T3", "Rain in Zürich 🌧"),
    ("T4", None),
    ("T5", "   "),
]
LISTING = [
    ("10", unicodedata.normalize("NFD", "will café open?")),
    ("11", "Rain in Zürich 🌦"),
    ("12", "rain in zürich 🌧"),
    ("13", "   "),
]


def test_normalized_title_laws(spark):
    df = spark.createDataFrame([(t,) for _, t in BOARD + LISTING], "title string")
    got = [r[0] for r in df.select(normalized_title("title")).collect()]
    assert got[0] == got[1] == got[5] == "will café open?"
    assert got[2] == got[7] and got[2] != got[6]
    assert got[3] is None and got[4] == ""


def test_title_links_pair_equal_normalized_titles(spark):
    active = spark.createDataFrame(BOARD, "event_ticker2 string, title string")
    opened = spark.createDataFrame(LISTING, "id string, title string")
    vectors = "key string, v array<double>"
    market_ok = spark.createDataFrame([("T1", [1.0, 0.0]), ("T3", [0.0, 0.0])], vectors).withColumnRenamed("key", "ticker")
    listing_ok = spark.createDataFrame([("10", [1.0, 1.0]), ("12", [1.0, 0.0])], vectors).withColumnRenamed("key", "id")
    winners = spark.createDataFrame([("T1", "10", 0.7)], "ticker string, winner_id string, score double")
    rows = {(r["event_ticker2"], r["id"]): (r["score"], r["is_winner"]) for r in title_links(active, opened, listing_ok, market_ok, winners).collect()}
    assert set(rows) == {("T1", "10"), ("T2", "10"), ("T3", "12")}
    assert abs(rows[("T1", "10")][0] - 2 ** -0.5) < 1e-12 and rows[("T1", "10")][1] is True
    assert rows[("T2", "10")] == (None, False)
    assert rows[("T3", "12")] == (0.0, False)
