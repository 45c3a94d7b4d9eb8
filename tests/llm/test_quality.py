"""Quality measurements against a plain count; all texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from crosslink.llm import jobs
from crosslink.llm.quality import ablation, mask, passes, quality_ledger

WORD = r"[^\x20\x09-\x0D]+"


def _measure(text):
    words = re.findall(WORD, text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    stutters = sum(a == b for a, b in zip(words, words[1:]))
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(c.isupper() for c in text),
        stutters, len(lines), len(lines) - len(set(lines)), len(covered),
    )


def _texts():
    rnd = random.Random(5)
    odd = ["", " \n\t", "one", "a b c d e", "a b c d e a b c d e", "x " * 40, "a\x0bb\x0cc d\re", "é ü ñ | $$ <b>", "\n\nsame\nsame\n same\n"]
    return odd + ["".join(rnd.choice("ab") + rnd.choice(["", " ", " ", "\n"]) for _ in range(rnd.randint(1, 90))) for _ in range(200)]


def test_measurements_equal_a_plain_count(spark):
    texts = _texts()
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, None, 2), (0, "repeated id", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words int")
    found = quality_ledger(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_capitals", "n_stutters", "n_lines", "n_dup_lines", "n_repeat_words"
    )
    assert sorted(map(str, (tuple(r) for r in found.collect()))) == sorted(str((i, *_measure(t or ""))) for i, t, _ in rows)
    assert quality_ledger(docs.limit(0)).count() == 0


def test_policies_and_ablation_read_only_the_bits(spark):
    prose = " ".join(f"word{i}" for i in range(50))
    texts = {1: prose, 2: "too short", 3: prose + " $$" * 9, 4: "a a a", 5: prose.upper()}
    ledger = quality_ledger(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    kept = {r.doc_id for r in ledger.where(passes(F.col("failed"), "prose-1")).collect()}
    assert kept == {1}
    assert {r.doc_id for r in ledger.where(passes(F.col("failed"), "base-1")).collect()} == {1, 3, 5}
    rules = {r.rule: (r.rejected, r.rejected_alone) for r in ablation(ledger, "prose-1").collect()}
    assert rules["too_few_words"] == (2, 1)
    assert rules["symbols"] == (1, 1)
    assert rules["stuttering"][1] == 0
    assert mask("base-1") == 0b11


def test_rules_account_for_every_rejection(spark, sf_small):
    rules = jobs.quality_ablation(spark, sf_small).collect()
    rejected = jobs.quality_verdicts(spark, sf_small).where("not kept").count()
    assert len(rules) == 7 and all(r.rejected >= r.rejected_alone for r in rules)
    assert sum(r.rejected_alone for r in rules) <= rejected <= sum(r.rejected for r in rules)
