"""Filled categories, the price history and saved sizes against plain calculations."""

from __future__ import annotations

from collections import defaultdict
from itertools import groupby

from crosslink import jobs
from crosslink.plans import options
from crosslink.sources import pages


def test_category_fill(spark):
    # Events and links made up for the test.
    opened = spark.createDataFrame(
        [("1", "own b"), ("1", "own a"), ("1", None), ("2", None), ("3", None), ("4", None), ("5", ""), (None, "x")], "id string, category string"
    )
    active = spark.createDataFrame(
        [("a", "sport"), ("a", "sport"), ("b", "news"), ("c", "news"), ("d", "z"), ("e", "y"), ("f", None), ("g", "own c"), (None, "w")],
        "event_ticker2 string, category string",
    )
    links = {"a": "2", "b": "2", "c": "2", "d": "3", "e": "3", "f": "4", "g": "1"}
    winners = spark.createDataFrame([(t, w, 1.0) for t, w in links.items()], "ticker string, winner_id string, score double")
    found = {row.id: tuple(row)[1:] for row in options.category_fill(active, winners, opened).collect()}
    assert found == {"1": ("own a", "own", 0), "2": ("news", "linked", 2), "3": ("y", "linked", 1), "4": (None, "none", 0), "5": ("", "own", 0)}


def test_saved_sizes(spark, sf_small, out_dir):
    out = f"{out_dir}/sizes"
    # Sizes can differ a little between writes, as rows may be stored in another order.
    first, again = ({(r.stage, r.format): r for r in jobs.snapshot_file_sizes(spark, sf_small, out).collect()} for _ in range(2))
    assert {key: r.n_rows for key, r in first.items()} == {key: r.n_rows for key, r in again.items()}
    assert all(again[key].n_bytes < 1.5 * r.n_bytes for key, r in first.items())  # overwritten, not added to
    rows = defaultdict(set)
    for row in first.values():
        rows[row.stage].add(row.n_rows)
        assert row.n_bytes > 0
    assert dict(rows) == {row.stage: {row.n_rows} for row in jobs.table_stats(spark, sf_small).collect()}
