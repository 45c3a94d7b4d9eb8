"""License notices in texts that are made up for the test."""

from __future__ import annotations

import random

from crosslink.llm.licenses import NOTICES, default_notices, find_licenses, license_texts


def test_notices_anywhere_in_a_text(spark):
    rnd = random.Random(10)
    filler = lambda n: " ".join(rnd.choice(["lorem", "ipsum", "dolor", "sit", "amet"]) + str(rnd.randint(0, 99)) for _ in range(n))
    docs, wanted = [], set()
    for i, (license, notice) in enumerate(list(NOTICES) * 12):
        docs.append((i, f"{filler(rnd.randint(0, 70))}\n{rnd.choice([notice, notice.upper()])}.\n{filler(rnd.randint(0, 70))}", 0))
        wanted.add((i, license))
    both = "Released under the MIT License. " + filler(3) + " Licensed under the Apache License, Version 2.0"
    docs += [(900, filler(300), 0), (901, None, 0), (902, "", 0), (903, both, 0), (904, "the rights are reserved, all of them", 0), (None, "All rights reserved", 0)]
    wanted |= {(903, "MIT"), (903, "Apache-2.0"), (None, "all-rights-reserved")}
    frame = spark.createDataFrame(docs, "doc_id long, text string, license int")
    found = find_licenses(frame, default_notices(spark)).collect()
    assert {(r.doc_id, r.license) for r in found} == wanted
    assert {r.containment for r in found} == {1.0}
    assert find_licenses(frame.limit(0), default_notices(spark)).count() == 0
    assert find_licenses(frame, default_notices(spark).limit(0)).count() == 0


def test_edited_long_notice(spark):
    words = [f"word{i}" for i in range(60)]
    edited = " ".join(words[:30] + ["changed"] + words[31:])
    cut = " ".join(words[:35])
    docs = spark.createDataFrame([(1, "before " * 20 + edited + " after" * 20), (2, cut)], "doc_id long, text string")
    notices = spark.createDataFrame([("own", " ".join(words))], "license string, text string")
    assert [(r.doc_id, r.license, round(r.containment, 3)) for r in find_licenses(docs, notices).collect()] == [(1, "own", round(51 / 56, 3))]


def test_file_headers_texts_and_identifiers(spark):
    header = """
     * This program is free software: you can redistribute it and/or modify
     * it under the terms of the GNU {} as published by
     * the Free Software Foundation, either version 3 of the License, or
     * (at your option) any later version."""
    texts = license_texts()
    docs = [(i, "some words before\n" + text) for i, (_, text) in enumerate(texts)]
    docs += [(100, header.format("General Public License")), (101, header.format("Affero General Public License"))]
    docs += [(102, "# one two\n# SPDX-License-Identifier: (MIT OR apache-2.0) AND GPL-2.0-or-later WITH Classpath-exception-2.0\nthree")]
    docs += [(103, "// SPDX-License-Identifier: Sleepycat"), (104, "a text without an SPDX-License-Identifier")]
    found = find_licenses(spark.createDataFrame(docs, "doc_id long, text string"), default_notices(spark)).collect()
    told = {(r.doc_id, r.license) for r in found if r.license != "all-rights-reserved"}
    wanted = {(i, license) for i, (license, _) in enumerate(texts)}
    assert told == wanted | {(100, "GPL-3.0"), (101, "AGPL-3.0"), (102, "MIT"), (102, "Apache-2.0"), (102, "GPL-2.0"), (103, "Sleepycat")}
    assert {r.start_word for r in found if r.doc_id == 102} == {2}


def test_two_licenses_of_one_family(spark):
    second, third = "licensed under the GNU General Public License, version 2", "released under the GNU General Public License, version 3"
    apart = " ".join(f"word{i}" for i in range(100))
    docs = [(1, f"{second}. {apart} {third}."), (2, f"{third}. {apart} {second}."), (3, second), (4, third), (5, f"{second}. {third}.")]
    found = find_licenses(spark.createDataFrame(docs, "doc_id long, text string"), default_notices(spark)).collect()
    both = {"GPL-2.0", "GPL-3.0"}
    assert {(r.doc_id, r.license) for r in found} == {(i, license) for i in (1, 2, 5) for license in both} | {(3, "GPL-2.0"), (4, "GPL-3.0")}
