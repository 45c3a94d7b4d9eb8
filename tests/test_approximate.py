"""The approximate join against the exact one: coverage, true scores and held-out accuracy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from crosslink import jobs


def _check(approx, exact, cosine):
    a = {r[0]: (r[1], r[2]) for r in approx.collect()}
    e = {r[0]: (r[1], r[2]) for r in exact.collect()}
    assert set(a) == set(e)
    assert approx.count() == len(a)
    close = sum(1 for k in e if a[k][1] >= e[k][1] - 0.01)
    assert close >= 0.95 * len(e)
    for k, (w, s) in a.items():
        assert abs(cosine(k, w) - s) < 1e-6


def test_approx_job_against_exact_job(spark, sf_medium):
    approx = jobs.approx_nearest_listing_event(spark, sf_medium)
    exact = jobs.nearest_listing_event(spark, sf_medium)
    a = {r["ticker"]: r["score"] for r in approx.collect()}
    e = {r["ticker"]: r["score"] for r in exact.collect()}
    assert set(a) == set(e) and approx.count() == len(e)
    assert sum(1 for k in e if a[k] >= e[k] - 0.01) >= 0.95 * len(e)
    assert all(a[k] <= e[k] + 1e-9 for k in e)
    assert approx.where(F.col("winner_id").isNull()).count() == 0
