"""Rules for single values and bodies, over values that are made up for the test."""

from __future__ import annotations

import datetime as dt
import tracemalloc

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from crosslink.functions import jsonvals as J
from crosslink.functions.time import iso_millis_text, parse_instant, utc_date
from crosslink.operators.similarity import _best, _Candidates
from crosslink.sources.pages import LISTING, page_facts


def test_numbers_in_json(spark):
    rows = ["1e3", "12.5", "7", '"8"', '"8.5"', '"x"', "null", "9007199254740993"]
    found = spark.createDataFrame([(r,) for r in rows], "t string").select(J.as_bigint(F.parse_json("t")).alias("n")).collect()
    assert [r.n for r in found] == [1000, 12, 7, 8, None, None, None, 9007199254740993]


def test_number_texts(spark):
    rows = ["1.5", " 2 ", "1d", "NaN", "1e2", ".5", "1\n", "", None, "0x1"]
    found = spark.createDataFrame([(r,) for r in rows], "t string").select(J.text_number(F.col("t")).alias("n")).collect()
    assert [r.n for r in found] == [1.5, 2.0, None, None, 100.0, 0.5, 1.0, None, None, None]


def test_times_do_not_depend_on_the_session_zone(spark):
    texts = ["2026-03-08T02:30:00Z", "2026-03-08T02:30:00Z\n", "2026-01-01T23:59:59.9999999-02:00", "0001-01-01T00:00:00Z", None]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        at = parse_instant("t")
        found = spark.createDataFrame([(t,) for t in texts], "t string").select(iso_millis_text(at).alias("s"), utc_date(at).alias("d")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r.s for r in found] == ["2026-03-08T02:30:00.000Z", None, "2026-01-02T01:59:59.999Z", "0001-01-01T00:00:00.000Z", None]
    assert found[0].d == dt.date(2026, 3, 8) and found[2].d == dt.date(2026, 1, 2)


def test_bodies_with_something_after_their_end(spark):
    bodies = {1: "[]", 2: "[] []", 3: '[{"id": "1"}]<html>', 4: "[] , []", 5: '[{"id": "1"}]', 6: "null", 7: "", 8: None}
    rows = [(i, 1, i, 0, dt.datetime(2026, 1, 1), 200, body) for i, body in bodies.items()]
    pages = spark.createDataFrame(rows, "page_id bigint, crawl_id bigint, page_no bigint, request_offset bigint, fetched_at timestamp, http_status int, body string")
    found = {r.page_id: r.verdict for r in page_facts(pages, LISTING).collect()}
    assert found == {1: "empty", 2: "bad_json", 3: "bad_json", 4: "bad_json", 5: "ok", 6: "wrong_shape", 7: "bad_json", 8: "bad_json"}


def test_equal_candidates_take_no_more_memory():
    one = np.random.default_rng(1).normal(size=64)
    keys = np.array([f"c{i:04d}" for i in range(3000)], dtype=object)
    matrix = np.where(np.arange(3000)[:, None] % 2 == 0, one, 0.0)
    queries = np.vstack([one, np.zeros(64)] * 200)
    tracemalloc.start()
    cand = _Candidates(keys, matrix, pd.DataFrame({"t": np.arange(3000)[::-1]}))
    best, score = _best(np.array(["q"] * 400, dtype=object), queries, cand, False)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50e6
    assert set(cand.keys[best[::2]]) == {"c2998"} and set(cand.keys[best[1::2]]) == {"c2999"}
    assert np.allclose(score[::2], 1) and (score[1::2] == 0).all()
