"""Groups are held against comparing all pairs of documents."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from crosslink.llm import shingle_sets
from crosslink.llm.shingle_sets import differing_bits, similar_documents, sketch


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _plain(rows):
    sets, group = [_shingles(text) for _, text in rows], list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        common = len(sets[i] & sets[j])
        if common and 100 * common >= 80 * (len(sets[i]) + len(sets[j]) - common):
            group[root(i)] = root(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        least[root(i)] = min(least.get(root(i), key), key)
    return sorted((key, len(sets[i]), least[root(i)]) for i, (key, _) in enumerate(rows))


def _found(spark, rows):
    frame = spark.createDataFrame([(key, text, "x", 3) for key, text in rows], "doc_id long, text string, key string, n int")
    return sorted(tuple(r) for r in similar_documents(frame).collect())


def _changed(words, share, rng):
    """Some words in a row replaced: similarity falls by steps around the threshold."""
    n = max(1, int(len(words) * share))
    at = rng.randrange(len(words) - n + 1)
    return words[:at] + [f"new{rng.randrange(10**6)}" for _ in range(n)] + words[at + n :]


@pytest.mark.parametrize("seed", [1, 2])
def test_same_as_all_pairs(spark, monkeypatch, seed):
    monkeypatch.setattr(shingle_sets, "BLOCK", 20)
    monkeypatch.setattr(shingle_sets, "FREQUENT", 15)
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(3_000)}"
    passage = [word() for _ in range(30)]
    texts = []
    for _ in range(25):  # chains: each text is changed anew, so its ends are far apart
        words = [word() for _ in range(rng.choice([7, 20, 60, 150]))]
        for _ in range(rng.randrange(1, 9)):
            texts.append(" ".join(words))
            words = _changed(words, rng.choice([0.02, 0.06, 0.1, 0.14]), rng)
    centre = [word() for _ in range(80)]
    texts += [" ".join(_changed(centre, rng.choice([0.02, 0.05, 0.1]), rng)) for _ in range(120)]
    texts += [" ".join(passage + [word() for _ in range(rng.choice([1, 3, 6, 20, 60]))]) for _ in range(60)]
    texts += [texts[0].upper()] * 30
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert _found(spark, rows) == _plain(rows)


def test_copies_are_linked_through_their_original(spark, monkeypatch):
    """Copies changed in three places are linked with the original text only, not with each other."""
    linked, components = [], shingle_sets.connected_components
    monkeypatch.setattr(shingle_sets, "connected_components", lambda nodes, edges: linked.append(nodes.distinct().count()) or components(nodes, edges))
    words = [f"w{i}" for i in range(142)]
    copies = [[f"new{copy}" if i % 47 == copy % 30 + 8 else word for i, word in enumerate(words)] for copy in range(150)]
    assert {row[2] for row in _found(spark, [(i, " ".join(text)) for i, text in enumerate([*copies, words])])} == {0}
    assert linked[0] > 120  # before any lists are compared


def test_sketches_bound_the_difference(spark):
    rng = np.random.default_rng(5)
    rows = []
    for n, m, both in [(5, 3, 1), (130, 125, 100), (120, 140, 90), (900, 1_000, 850), (2_000, 2_100, 10), (10, 5_000, 0), (1, 1, 1)]:
        hashes = rng.integers(0, 1 << 63, n + m - both, dtype=np.uint64)
        rows.append((sketch(hashes[:n]).tolist(), sketch(hashes[n - both :]).tolist(), n + m - 2 * both))
    found = spark.createDataFrame(rows, "a array<long>, b array<long>, differing int").select("differing", differing_bits(F.col("a"), F.col("b")).alias("bits")).collect()
    assert all(row.bits <= row.differing for row in found)
    assert sum(row.bits > row.differing / 2 for row in found) >= 3


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(50_000))
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "one two"), (5, "One\x0btwo"), (6, "one two three four five"), (7, "a b c d e f"), (8, long), (9, long + " end"), (10, "one two"), (10, "x")]
    assert _found(spark, rows) == _plain(rows)
    assert _found(spark, []) == []
    assert _found(spark, [(5, None)]) == [(5, 0, 5)]


def test_missing_ids(spark):
    frame = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (None, "d")], "doc_id long, text string")
    assert sorted(map(str, (tuple(r) for r in similar_documents(frame).collect()))) == ["(7, 1, 7)", "(None, 1, 7)", "(None, 1, None)"]
