"""Reply links of messages that are made up for the test."""

from __future__ import annotations

import random
import time

from pyspark.sql import functions as F

from crosslink.llm.quotations import in_reply_order, link_replies


def test_nested_quotations(spark):
    rows = [
        (1, 0, "Shall we meet?\nOn Monday maybe.", 0),
        (1, 1, "> Shall we  MEET?\n> On Monday maybe.\nMonday is fine.", 0),
        (1, 2, "> On Monday maybe.\n\nTuesday for me.", 0),
        (1, 3, ">> Shall we meet?\n> Monday is fine.\nGood\nthen.", 0),
        (1, 4, "Something else > that.", 0),
        (1, 5, "> nobody wrote this\nhm", 0),
        (2, 0, "> Shall we meet?\nanother thread", 0),
        (3, 7, None, 0), (3, 7, "", 0), (None, 1, "> Monday is fine.\nlost", 0), (3, None, "no order", 0),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, text string, root int")
    found = {(r.conv_id, r.turn, r.text): (r.parent, r.root, r.depth) for r in link_replies(messages).collect()}
    assert found == {
        (1, 0, "Shall we meet?\nOn Monday maybe."): (None, 0, 0),
        (1, 1, "Monday is fine."): (0, 0, 1),
        (1, 2, "\nTuesday for me."): (0, 0, 1),
        (1, 3, "Good\nthen."): (1, 0, 2),
        (1, 4, "Something else > that."): (None, 4, 0),
        (1, 5, "hm"): (None, 5, 0),
        (2, 0, "another thread"): (None, 0, 0),
        (3, 7, ""): (None, 7, 0),
        (None, 1, "lost"): (None, 1, 0),
        (3, None, "no order"): (None, None, 0),
    }
    assert link_replies(messages).count() == len(rows)
    assert link_replies(messages.limit(0)).count() == 0


def test_long_chain(spark):
    rows = [(1, i, f"> message {i - 1}\nmessage {i}") for i in range(70)]
    found = link_replies(spark.createDataFrame(rows, "conv_id long, turn long, text string")).collect()
    assert all((r.root, r.depth, r.parent) == (0, r.turn, r.turn - 1 if r.turn else None) for r in found)


def test_quotation_wrapped_anew(spark):
    # The messages are made up for the test.
    said = "a rather long line that a mail program does not leave as it is\nand a second one that follows it"
    reply = "> a rather long line that a mail\n> program does not leave as it is and a\n> second one that follows it\nyes"
    messages = spark.createDataFrame([(1, 0, said), (1, 1, "something else"), (1, 2, reply)], "conv_id int, turn int, text string")
    assert {(r.turn, r.parent) for r in link_replies(messages).collect()} == {(0, None), (1, None), (2, 0)}


def _plain(messages):
    """Parents by comparing every quoted line with every earlier message; lines are never wrapped."""
    found = {}
    for at, text in messages.items():
        votes = {}
        quoted = {}
        for line in text.split("\n"):
            level = len(line) - len(line.lstrip(">"))
            if level and line.strip("> "):
                key = line.strip("> ").lower()
                quoted[key] = min(level, quoted.get(key, level))
        for key, level in quoted.items():
            writers = [other for other, said in messages.items() if other < at and key in [x.lower().strip() for x in said.split("\n") if not x.startswith(">")]]
            if writers:
                votes.setdefault(max(writers), []).append(level)
        best = max(votes, key=lambda m: (-min(votes[m]), len(votes[m]), m), default=None)
        found[at] = best
    return found


def test_same_as_comparing_all_messages(spark):
    """Made-up conversations in which short lines such as "Yes." come back; quoted lines stand apart."""
    rnd = random.Random(8)
    rows, wanted = [], {}
    for thread in range(30):
        messages = {}
        for at in range(12):
            quotes = []
            for other in rnd.sample(sorted(messages), min(len(messages), rnd.randrange(3))):
                own = [x for x in messages[other].split("\n\n") if not x.startswith(">")]
                quotes += [">" * rnd.randint(1, 2) + " " + x for x in own if rnd.random() < 0.8]
            messages[at] = "\n\n".join(quotes + rnd.sample(["Yes.", "No.", "Why?", f"Line {thread} {at}", f"More {at % 3}"], 2))
        rows += [(thread, at, text) for at, text in messages.items()]
        wanted |= {(thread, at): parent for at, parent in _plain(messages).items()}
    found = in_reply_order(link_replies(spark.createDataFrame(rows, "conv_id long, turn long, text string"))).collect()
    assert {(r.conv_id, r.turn): r.parent for r in found} == wanted
    place = {(r.conv_id, r.turn): i for i, r in enumerate(found)}
    assert all(r.parent is None or place[r.conv_id, r.parent] < place[r.conv_id, r.turn] for r in found)
    assert not any(">" in r.text for r in found)


def test_many_lines_in_one_message(spark):
    lines = spark.createDataFrame([(1, 1, ""), (1, 2, "> ")], "conv_id long, turn long, mark string")
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(100_000)), lambda i: F.concat("mark", F.lit("line "), i.cast("string"))), "\n")
    started = time.monotonic()
    assert {r.turn: r.parent for r in link_replies(lines.withColumn("text", text)).collect()} == {1: None, 2: 1}
    assert time.monotonic() - started < 60
