"""The weights are held against plain sums, and the draw against a plain sort."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from crosslink.llm.importance import bucket_counts, planes, resample, shared_sum

BUCKETS = 500


@given(st.lists(st.tuples(st.integers(0, 5000), st.integers(0, 20000)), min_size=1, max_size=200))
@settings(deadline=None)
def test_planes_sum_products(pairs):
    a, b = (np.array(column) for column in zip(*pairs, strict=True))
    assert shared_sum(planes(a), planes(b)) == int((a * b).sum())


def test_counts_runs_of_words():
    n_words, counts = bucket_counts("Ab ab-É ab é".encode(), longest=2, buckets=BUCKETS)
    runs = ["ab", "ab", "É", "ab", "é", "ab ab", "ab É", "É ab", "ab é"]
    assert n_words == 5
    assert {i: int(n) for i, n in enumerate(counts) if n} == Counter(zlib.crc32(run.encode()) % BUCKETS for run in runs)


def _plain(docs, target, percent, least_words):
    """Every step in plain Python."""
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    bucket = lambda word: zlib.crc32(word.encode()) % BUCKETS
    s, t = (Counter(bucket(w) for text in texts for w in words(text)) for texts in ([text for _, text in docs], target))
    total_s, total_t = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total_s + BUCKETS) / ((s[b] + 1) * (total_t + BUCKETS))))
    rows = []
    for key, text in docs:
        found = [gain(bucket(w)) for w in words(text)]
        weight = sum(found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        rows.append((key, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    fit = sorted((r for r in rows if r[1] >= least_words), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(fit[: len(fit) * percent // 100])}
    return sorted((*r, ranks.get(r[0])) for r in rows)


def test_draw_equals_plain_sort(spark):
    topics = ["alpha beta gamma", "delta Epsilon zeta", "ETA theta iota ÀÉ", "12 kappa-lambda"]
    docs = [(i, " ".join(topics[(i * k) % 4] for k in range(1, 2 + i % 9))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, " \n- "), (303, "long " * 30_000)]
    target = ["delta epsilon delta", "kappa", None, ""]
    frame = spark.createDataFrame([(i, text, 7, 7) for i, text in docs], "doc_id long, text string, score int, step int")
    found = resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), percent=20, least_words=5, buckets=BUCKETS)
    assert sorted(tuple(r) for r in found.drop("n_words").collect()) == _plain(docs, target, 20, 5)


def test_empty_tables_and_missing_ids(spark):
    texts = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, "c"), (1, "d e f")], "doc_id long, text string")
    none = texts.limit(0)
    assert resample(none, texts).count() == 0
    found = resample(texts, none, percent=50, least_words=2, buckets=BUCKETS).collect()
    assert len(found) == 4 and sorted(r["rank"] for r in found if r["rank"]) == [1]
