"""Landed-page audit, crawl progress and page-event extraction against a pure-Python model."""

from __future__ import annotations

import math

import pandas as pd
import pytest

import pagemodel
from crosslink import jobs
from crosslink.sources import pages


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if hasattr(v, "item"):
        v = v.item()
    return v


def _rows(records, cols):
    return sorted(tuple(_norm(r[c]) for c in cols) for r in records)


def _spark_rows(df, cols):
    return sorted(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf_medium, odd):
    return sf_medium if request.param == "sf0.01" else odd


def test_listing_page_audit_matches_model(spark, folder):
    model = pagemodel.listing_audit(pd.read_parquet(f"{folder}/listing_pages.parquet"))
    got = jobs.listing_page_audit(spark, folder)
    cols = ["page_id", "crawl_id", "page_no", "verdict", "n_events", "accepted"]
    assert _spark_rows(got, cols) == _rows(model.to_dict("records"), cols)


def test_board_page_audit_matches_model(spark, folder):
    model = pagemodel.board_audit(pd.read_parquet(f"{folder}/board_pages.parquet"))
    got = jobs.board_page_audit(spark, folder)
    cols = ["page_id", "crawl_id", "page_no", "verdict", "n_events", "is_last", "accepted"]
    assert _spark_rows(got, cols) == _rows(model.to_dict("records"), cols)


def test_crawl_health_matches_model(spark, folder):
    lp = pagemodel.progress(pagemodel.listing_audit(pd.read_parquet(f"{folder}/listing_pages.parquet")), "listing")
    bp = pagemodel.progress(pagemodel.board_audit(pd.read_parquet(f"{folder}/board_pages.parquet")), "board")
    cols = ["venue", "crawl_id", "end_page", "first_gap", "pages_used", "complete", "events", "landings"]
    expected = _rows(pd.concat([lp, bp]).to_dict("records"), cols)
    assert _spark_rows(jobs.crawl_health(spark, folder), cols) == expected


def test_listing_crawl_ingest_matches_model(spark, folder, out_dir):
    audit = pagemodel.listing_audit(pd.read_parquet(f"{folder}/listing_pages.parquet"))
    expected = pagemodel.listing_events(audit, pagemodel.progress(audit, "listing"))
    got = jobs.listing_crawl_ingest(spark, folder, out=f"{out_dir}/listing_ingest_{folder.rsplit('/', 1)[-1]}")
    cols = ["crawl_id", "page_no", "event_pos", "id", "title", "volume"]
    assert got.columns == pages.LISTING_INGEST_COLUMNS
    assert _spark_rows(got, cols) == _rows(expected, cols)


def test_board_crawl_ingest_matches_model(spark, folder, out_dir):
    audit = pagemodel.board_audit(pd.read_parquet(f"{folder}/board_pages.parquet"))
    every = pagemodel.board_markets(audit, pagemodel.progress(audit, "board"))
    got = jobs.board_crawl_ingest(spark, folder, out=f"{out_dir}/board_ingest_{folder.rsplit('/', 1)[-1]}")
    assert got.columns == pages.BOARD_INGEST_COLUMNS
    cols = ["crawl_id", "page_no", "event_pos", "market_pos", "title", "event_ticker", "category", "volume"]
    active = [dict(r, event_ticker2=r["ticker"]) for r in every if r["status"] == "active"]
    assert _spark_rows(got, cols + ["event_ticker2"]) == _rows(active, cols + ["event_ticker2"])
    assert _spark_rows(jobs.board_absent_defaults(spark, folder), cols) == _rows(every, cols)


def test_ingest_json_lines_hold_the_same_rows(spark, sf_medium, out_dir):
    folder = f"{out_dir}/listing_ingest_roundtrip"
    parquet = jobs.listing_crawl_ingest(spark, sf_medium, out=folder)
    lines = spark.read.json(f"{folder}/listing_events.json")
    assert lines.count() == parquet.count()
    keys = ["crawl_id", "page_no", "event_pos"]
    assert sorted(map(tuple, lines.select(*keys).collect())) == sorted(map(tuple, parquet.select(*keys).collect()))
    quarantined = spark.read.parquet(f"{folder}/quarantine")
    assert quarantined.where("verdict in ('ok', 'empty')").count() == 0


def test_latest_complete_crawls_pick_the_largest_complete(spark, sf_medium):
    health = jobs.crawl_health(spark, sf_medium).where("complete").groupBy("venue").max("crawl_id").collect()
    picked = {r["venue"]: r["crawl_id"] for r in jobs.latest_complete_crawls(spark, sf_medium).collect()}
    assert picked == {r["venue"]: r["max(crawl_id)"] for r in health}
