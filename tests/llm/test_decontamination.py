"""Benchmark passages against a comparison with every window; all texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from crosslink.llm.decontamination import find_leaks


def _shingles(words, width):
    return Counter(tuple(words[i : i + width]) for i in range(len(words) - width + 1))


def _best(text, item):
    words, wanted = ([w for w in re.findall(r"[^\W_]+", (t or "").lower())] for t in (text, item))
    width, best = min(5, len(wanted)), 0.0
    for start in range(max(1, len(words) - len(wanted) + 1)) if wanted and len(words) >= width else ():
        a, b = _shingles(words[start : start + len(wanted)], width), _shingles(wanted, width)
        best = max(best, (a & b).total() / (a | b).total())
    return best


def test_leaks_equal_a_comparison_of_all_windows(spark):
    rnd = random.Random(9)
    words = [a + b for a in ("ka", "lo", "mi", "ru", "te") for b in ("n", "ra", "s", "vo", "x", "ja")]
    speak = lambda n: [rnd.choice(words) for _ in range(n)]
    items = {i: speak(n) for i, n in enumerate([12, 20, 35, 60, 60, 8, 5, 3])}
    docs = {}
    for doc in range(120):
        body = speak(rnd.randint(0, 80))
        if doc % 2:
            passage = list(items[rnd.randrange(len(items))])
            for _ in range(rnd.choice([0, 0, 1, 2])):  # edited copies
                passage[rnd.randrange(len(passage))] = "edited"
            at = rnd.randint(0, len(body))
            body[at:at] = passage
        docs[doc] = rnd.choice([" ", ", ", "\n"]).join(body).title()
    docs |= {500: None, 501: "", 502: " ".join(items[4] * 2), 503: "an item without any id at all"}
    benchmark = [(i, " ".join(w), 1) for i, w in items.items()] + [(90, None, 1), (91, " .", 1), (None, "an item without any id at all", 1)]
    found = find_leaks(
        spark.createDataFrame([(i, t, 7) for i, t in docs.items()] + [(None, " ".join(items[0]), 7), (502, "", 7)], "doc_id long, text string, reference int"),
        spark.createDataFrame(benchmark, "item_id long, text string, n_words int"),
    ).collect()
    wanted = {(d, i): _best(t, " ".join(w)) for d, t in docs.items() for i, w in items.items()}
    wanted = {pair: s for pair, s in wanted.items() if s >= 0.8} | {(None, 0): 1.0, (503, None): 1.0}
    assert {(r.doc_id, r.item_id): round(r.similarity, 6) for r in found} == {pair: round(s, 6) for pair, s in wanted.items()}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words that stand here alone")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert find_leaks(docs.limit(0), items).count() == 0
    assert find_leaks(docs, items.limit(0)).count() == 0
    assert find_leaks(docs, items).count() == 1


def test_no_copy_just_similar_enough_is_missed(spark):
    items = {i: [f"w{i}x{j}" for j in range(60)] for i in [1395, 4411, 6274]}
    docs = [(i, " ".join([f"edited{i}x0", *item[1:30], f"edited{i}x30", *item[31:]])) for i, item in items.items()]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in items.items()], "item_id long, text string")
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, round(r.similarity, 3)) for r in found} == {(i, i, round(50 / 62, 3)) for i in items}
