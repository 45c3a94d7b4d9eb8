"""Crawl history: state merges, crawl-to-crawl changes, duplicate landings and drift repeats."""

from __future__ import annotations

import datetime as dt
import json
import random

import pandas as pd
import pytest

import pagemodel
from crosslink import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf_medium, odd):
    return sf_medium if request.param == "sf0.01" else odd


def test_board_state_matches_model(spark, folder, out_dir):
    expected = pagemodel.board_state(pd.read_parquet(f"{folder}/board_pages.parquet"))
    got = jobs.board_state_upsert(spark, folder, out=f"{out_dir}/board_state_{folder.rsplit('/', 1)[-1]}")
    rows = {r["ticker"]: (r["status"], r["volume"], r["first_crawl_id"], r["last_crawl_id"], r["n_crawls"]) for r in got.collect()}
    assert rows == expected


def test_board_changes_match_model(spark, folder):
    expected = pagemodel.board_changes(pd.read_parquet(f"{folder}/board_pages.parquet"))
    got = {tuple(r) for r in jobs.board_crawl_changes(spark, folder).collect()}
    assert got == expected


def _landing(page_id, crawl_id, page_no, hours, body, status=200):
    return (page_id, crawl_id, page_no, 0, dt.datetime(2026, 3, 1) + dt.timedelta(hours=hours), status, body)


# Made-up listing landings for the test: a page landed twice (once reordered, once changed),
# an event repeated across pages by offset drift, and a failed attempt.
LISTING_ROWS = [
    _landing(1, 7, 0, 0, json.dumps([{"id": "9", "closed": False, "volume": 1.5}, {"id": "8", "closed": False}])),
    _landing(2, 7, 0, 5, '[{"volume": 1.5, "closed": false, "id": "9"}, {"closed": false, "id": "8"}]'),
    _landing(3, 7, 1, 1, None, status=502),
    _landing(4, 7, 1, 2, json.dumps([{"id": "8", "closed": False, "volume": 2.0}, {"id": "7", "closed": True}])),
    _landing(5, 7, 2, 3, "[]"),
    _landing(6, 8, 0, 30, json.dumps([{"id": "9", "closed": False}])),
    _landing(7, 8, 0, 40, json.dumps([{"id": "9", "closed": True}])),
    _landing(8, 8, 1, 31, "[]"),
]
SCHEMA = "page_id bigint, crawl_id bigint, page_no bigint, request_offset bigint, fetched_at timestamp, http_status int, body string"
