"""Near-duplicate groups against a comparison of all pairs; all texts are made up for the test."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from crosslink.llm.simhash import as_hex, fingerprint, fingerprint_links, near_duplicates
from crosslink.operators.graph import connected_components


def _plain_fingerprint(text, words=3):
    tokens = "".join(c.lower() if c.isascii() else c for c in text)
    for space in "\t\n\x0b\x0c\r":
        tokens = tokens.replace(space, " ")
    tokens = [t for t in tokens.split(" ") if t]
    shingles = [" ".join(tokens[i : i + words]) for i in range(max(1, len(tokens) - words + 1))] if tokens else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(fingerprints, distance):
    """Smallest id reachable, by comparing all pairs until nothing changes."""
    least = dict(enumerate(range(len(fingerprints))))
    changed = True
    while changed:
        changed = False
        for a, fa in enumerate(fingerprints):
            for b, fb in enumerate(fingerprints):
                if (fa ^ fb).bit_count() <= distance and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def test_fingerprint_equals_plain_rule():
    texts = ["", "  \n", "One", "one TWO", "Ünï Code É é A", "a b c a b c a b c", "x y z\x85w q", "w " * 5000 + "end"]
    assert [fingerprint(t) for t in texts] == [_plain_fingerprint(t) for t in texts]
    assert fingerprint("ONE two Three four") == fingerprint("one two three four")


@pytest.mark.parametrize("distance", [1, 2])
def test_links_connect_exactly_the_close_fingerprints(spark, distance):
    rnd = random.Random(distance)
    bases = [rnd.getrandbits(64) for _ in range(12)]
    made = {0, 1 << 63, (1 << 64) - 1}
    for base in bases:  # from lone fingerprints to crowds around one of them
        for _ in range(rnd.choice([1, 2, 3, 40])):
            made.add(base ^ sum({1 << rnd.randrange(64) for _ in range(rnd.randint(0, 4))}))
    chain = rnd.getrandbits(64)
    for _ in range(30):
        made.add(chain)
        chain ^= sum({1 << rnd.randrange(64) for _ in range(distance)})
    values = sorted(made)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    distinct = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    links = fingerprint_links(distinct, distance)
    assert links.where(F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) > distance).count() == 0
    found = {r.node: r.group_id for r in connected_components(distinct.toDF("node"), links).collect()}
    wanted = _groups(values, distance)
    same = {}
    for i, v in enumerate(signed):
        assert same.setdefault(found[v], wanted[i]) == wanted[i]
    assert len(same) == len(set(wanted.values()))


def test_groups_of_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(400))
    near = text.replace("word200", "other")
    rows = [(5, text, "x"), (3, near, "x"), (9, text.upper(), None), (4, None, "x"), (7, "", "x"), (8, " \t", "x"), (11, "quite another text", "x"), (11, "quite another text", "x"), (None, "no id here at all", "x"), (None, text, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = near_duplicates(docs).select("doc_id", as_hex(F.col("fingerprint")).alias("f"), "component_id").collect()
    assert len(found) == len(rows)
    assert all(r.f == f"{_plain_fingerprint(t or ''):016x}" for r in found for i, t, _ in rows if i is not None and i == r.doc_id)
    prints = [_plain_fingerprint(t or "") for _, t, _ in rows]
    least = _groups(prints, 2)
    smallest = {g: min((rows[i][0] for i in least if least[i] == g and rows[i][0] is not None), default=None) for g in least.values()}
    wanted = sorted((str(rows[i][0]), str(smallest[least[i]])) for i in least)
    assert sorted((str(r.doc_id), str(r.component_id)) for r in found) == wanted


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
