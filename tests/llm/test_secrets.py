"""Credential findings against plain pattern search; all credentials are made up for the test."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from crosslink.llm.secrets import redact, scan_secrets

PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 32),
]
MIXED = "qW3" + "eR5tY7uI9oP1aS3dF5gH7"  # a made-up mixed string


def _plain(text):
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, p, group, least) in enumerate(PATTERNS) for m in p.finditer(text) if len(m[group]) >= least]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


def _texts():
    rnd = random.Random(6)
    parts = ["password=", "Token: '", 'api_key" = "', "secret", " ", "\n", "é😀", "a1b2c3d4", "0f" * 16, "0f" * 20, "AKIA", "AKIAABCDEFGH1234", "short", "=", "x", "passwd:", "APIKEY=", "."]
    return [None, "", "no findings"] + ["".join(rnd.choice(parts) for _ in range(rnd.randint(1, 25))) for _ in range(400)]


def test_base_spans_equal_plain_search(spark):
    rows = [(i, t, f"s{i % 7}", 0) for i, t in enumerate(_texts())] + [(1, "token=abcdefgh", None, 0), (None, "token=abcdefgh", "s1", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, spans int")
    found = scan_secrets(docs).select("doc_id", F.expr("transform(filter(spans, s -> s.kind != 'mixed'), s -> concat_ws(':', s.kind, s.start, s.end))").alias("s"))
    assert sorted((str(r.doc_id), r.s) for r in found.collect()) == sorted((str(i), _plain(t or "")) for i, t, _, _ in rows)
    assert scan_secrets(docs.limit(0)).count() == 0


def test_owners_tell_examples_from_live_values(spark):
    rows = [(i, "use token = examplevalue1 here", f"owner{i}") for i in range(4)]  # copied by four owners
    rows += [(10, "token=onlyhere99", "owner1"), (11, "token=onlyhere99", "owner1")]
    rows += [(20, f"it is {MIXED}.", "owner2")] + [(30 + i, f"as in {MIXED[::-1]} above", f"owner{i}") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r.spans for r in scan_secrets(docs).collect()}
    assert {(s.verdict, s.repositories, s.owners) for i in range(4) for s in found[i]} == {("copied", 4, 4)}
    assert {(s.verdict, s.repositories, s.owners) for i in (10, 11) for s in found[i]} == {("live", 2, 1)}
    assert [(s.kind, s.start, s.end) for s in found[20]] == [("mixed", 6, 30)]
    assert found[30] == []


def test_redaction(spark):
    text = "é token=" + "0f" * 20 + " and AKIAABCDEFGH1234 end"
    docs = spark.createDataFrame([(1, text, "a"), (2, "plain", "a")], "doc_id long, text string, source string")
    both = docs.join(scan_secrets(docs), "doc_id").select("doc_id", redact(F.col("text"), F.col("spans")).alias("t"))
    assert dict(map(tuple, both.collect())) == {1: "é [credential] and [credential] end", 2: "plain"}


def test_long_string_whose_first_digit_comes_late(spark):
    # The key is made up for the test.
    key = "aB" * 80 + "7"
    docs = spark.createDataFrame([("1", f"see {key} here", "a"), ("2", "aB" * 80, "a")], "doc_id string, text string, source string")
    assert {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in scan_secrets(docs).collect()} == {"1": [("mixed", 4, 165)], "2": []}


def test_very_many_findings_in_one_text(spark):
    n, sample = 60_000, f"x token=abcdefgh1 é {MIXED} "
    docs = spark.createDataFrame([(1, "a", n), (2, "b", 700)], "doc_id long, source string, n int").withColumn("text", F.expr(f"repeat('{sample}', n)"))
    started = time.monotonic()
    found = scan_secrets(docs)
    both = docs.join(found, "doc_id").select("doc_id", F.size("spans").alias("size"), F.element_at("spans", -1).alias("last"), redact(F.col("text"), F.col("spans")).alias("text"))
    rows = {r.doc_id: r for r in both.collect()}
    assert time.monotonic() - started < 60
    for key, times in ((1, n), (2, 700)):
        assert rows[key].size == 2 * times and rows[key].last.end == len(sample) * times - 1
        assert rows[key].text == "x [credential] é [credential] " * times
