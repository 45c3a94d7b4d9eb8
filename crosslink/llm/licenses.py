"""License notices in texts.

Notices are short sentences, standard file headers and whole license texts. Texts are cut into
overlapping windows twice as long as a notice, so that every notice lies whole in some window.
Only texts that have enough word shingles of notices of one length are cut, where they have them.
MinHash values of a window's shingles retrieve the notices it may hold, and the share of the
notice's shingles that the window contains decides.

A window that holds a notice shares at least one in six shingles with it, whatever stands around
it. With 64 bands of one value each, one such window in 100,000 would go unnoticed.

Licenses named after ``SPDX-License-Identifier:`` are read from there, known or not.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosslink.llm.passages import normal_words, reference_passages, shingle_hits, shingles
from crosslink.session import durable

CONTAINMENT = 0.8
BANDS = 64
BROADCAST_CELLS = 5_000_000  # places of hits, 4 bytes each

_GNU = (
    ("GPL-1.0", "General Public License", "1"),
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.0", "Library General Public License", "2"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)
_GNU_FORMS = (
    "licensed under the GNU {name}, version {version}",
    "licensed under the GNU {name} v{version}",
    "redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation, either version {version} of the License",
    "redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation; version {version} of the License",
    "redistribute it and/or modify it under the terms of the GNU {name} version {version} as published by the Free Software Foundation",
)

#: Usual short notices and file headers of well-known licenses, by SPDX name where there is one.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    *((license, form.format(name=name, version=version)) for license, name, version in _GNU for form in _GNU_FORMS),
    ("MPL-1.1", "subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v2.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice"),
    ("ISC", "Licensed under the ISC License"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. The software is provided"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "Licensed under CC0 1.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
    ("all-rights-reserved", "All rights reserved"),
)

_ID = r"[( \t]*[A-Za-z0-9][A-Za-z0-9.+:-]*(?:[ \t]*\))*"
DECLARED = rf"(?i)SPDX-License-Identifier:{_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*"


def license_texts() -> list[tuple[str, str]]:
    """Whole texts of well-known licenses, by SPDX name."""
    found = [file for file in files("crosslink.llm").joinpath("license_texts").iterdir() if file.name.endswith(".txt")]
    return sorted((file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in found)


def default_notices(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([*NOTICES, *license_texts()], "license string, text string")


def _minhash(hashes: Column) -> Column:
    """One value for each band: its number and the least of the shingles' hashes under that number."""
    bands = F.sequence(F.lit(0), F.lit(BANDS - 1))
    return F.transform(bands, lambda band: F.xxhash64(band, F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, band)))))


def _windows(docs: DataFrame, id_col: str, text_col: str, known: DataFrame, containment: float) -> DataFrame:
    """Windows ``(id, text_key, start, n_words, width, window)`` twice as long as the notices they may hold."""
    least = known.groupBy("n_words", "width").agg(F.min(F.size(F.array_distinct("shingles"))).alias("least"))
    hits = shingle_hits(docs, id_col, text_col, known, "n_words", "width").select("id", "text_key", "n_words", "width", "shingle", (F.col("at") - F.col("at") % F.col("n_words")).alias("cell"))
    enough = (
        hits.groupBy("id", "text_key", "n_words", "width").agg(F.size(F.collect_set("shingle")).alias("n"), F.collect_set("cell").alias("cells"))
        .join(F.broadcast(least), ["n_words", "width"])
        .where(F.col("n") >= F.lit(containment) * F.col("least"))
        .groupBy("id", "text_key").agg(F.collect_list(F.struct("n_words", "width", "cells")).alias("sizes"))
    )
    enough = durable(enough)
    size = enough.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda n, s: n + F.size(s["cells"])))).first()[0] or 0
    enough = F.broadcast(enough) if size <= BROADCAST_CELLS else enough  # texts are shuffled for very many hits only
    texts = docs.select(docs[id_col].alias("doc"), F.xxhash64(docs[text_col]).alias("key"), docs[text_col].alias("text"))
    cut = texts.join(enough, F.expr("doc <=> id and key = text_key")).select("id", "text_key", normal_words(F.col("text")).alias("words"), "sizes")
    last = F.greatest(F.lit(0), F.size("words") - 2 * F.col("n_words"))
    starts = F.flatten(F.transform("cells", lambda cell: F.array(cell, cell - F.col("n_words"))))
    return (
        cut.select("id", "text_key", "words", F.inline("sizes"))
        .withColumn("start", F.explode(F.array_distinct(F.transform(starts, lambda start: F.greatest(F.lit(0), F.least(start, last))))))
        .select("id", "text_key", "start", "n_words", "width", F.slice("words", F.col("start") + 1, 2 * F.col("n_words")).alias("window"))
    )


def declared_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licenses that ``SPDX-License-Identifier`` lines name: ``(id, license, start_word)``, a row for each mention.

    Additions such as ``-only`` and ``-or-later`` and exceptions after ``WITH`` are left out.
    """
    text = F.col("text")
    tagged = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).where(text.rlike(DECLARED))
    parts = tagged.select("id", "text", F.split("text", DECLARED, -1).alias("gaps"), F.regexp_extract_all("text", F.lit(DECLARED), F.lit(0)).alias("tags"))
    length = lambda pieces, n: F.aggregate(F.slice(pieces, 1, n), F.lit(0), lambda done, piece: done + F.length(piece))
    each = parts.select("id", "text", "gaps", "tags", F.posexplode("tags").alias("i", "tag"))
    before = text.substr(F.lit(1), length(F.col("gaps"), F.col("i") + 1) + length(F.col("tags"), F.col("i")))
    names = F.split(F.regexp_replace(F.regexp_replace("tag", r"^[^:]*:[( \t]*", ""), r"(?i)[ \t]+WITH[ \t]+[^ \t()]+", ""), r"(?i)[ \t()]+(?:(?:AND|OR)[ \t(]+)?")
    named = each.select("id", F.size(normal_words(before)).alias("start_word"), F.explode(names).alias("name"))
    plain = F.regexp_replace("name", r"(?i)(?:-only|-or-later|[+.:])+$", "")
    usual = F.filter(F.array(*[F.lit(name) for name in sorted({name for name, _ in NOTICES})]), lambda name: F.lower(name) == F.lower(plain))
    return named.where("name != ''").select("id", F.coalesce(F.get(usual, F.lit(0)), plain).alias("license"), "start_word")


def find_licenses(docs: DataFrame, notices: DataFrame, id_col: str = "doc_id", text_col: str = "text", containment: float = CONTAINMENT) -> DataFrame:
    """License notices in documents: a row ``(id, license, containment, start_word)`` for each pair.

    ``notices`` has ``license`` and ``text``; a license can have several. A document has a
    notice if a window of its text contains at least the given share of the notice's five-word
    shingles (shorter notices: all words in order). Where notices of different licenses share
    words at the same place, the one that is contained best has them, all of them if equal. The best
    window of each license is told, the first of equals. Licenses that a document declares by
    SPDX identifier count as contained whole. Case, punctuation and white space don't
    matter. Null and empty texts have no notice. Rows with a repeated id count as one document;
    rows without an id are told together under null. Empty tables give an empty result, and
    further columns are left out.
    """
    numbered = notices.select(F.struct("license", "text").alias("name"), "text").distinct()
    known = durable(
        reference_passages(numbered, "name", "text")
        .select(F.xxhash64("reference").alias("reference"), F.col("reference.license").alias("license"), "n_words", "width", "shingles")
    )
    windows = durable(
        _windows(docs, id_col, text_col, known, containment)
        .withColumn("shingles", shingles(F.col("window"), F.least("width", F.size("window"))))
        .select(F.monotonically_increasing_id().alias("number"), "id", "text_key", "start", "n_words", "shingles")
    )
    index = known.select("reference", "n_words", F.explode(_minhash(F.col("shingles"))).alias("band"))
    retrieved = windows.select("number", "n_words", F.explode(_minhash(F.col("shingles"))).alias("band")).join(index, ["n_words", "band"]).select("number", "reference").distinct()
    wanted = known.select("reference", "license", F.col("shingles").alias("wanted"))
    common = F.array_intersect("wanted", "shingles")
    held = retrieved.join(windows, "number").join(wanted, "reference").select("*", common.alias("common"), F.size(F.array_distinct("wanted")).alias("n_wanted"))
    places = F.filter(F.transform("shingles", lambda h, i: F.struct((F.col("start") + i).alias("at"), h.alias("shingle"))), lambda p: F.array_contains("common", p["shingle"]))
    enough = durable(
        held.withColumn("share", F.size("common") / F.col("n_wanted"))
        .where(F.col("share") >= containment)
        .select("number", "reference", "id", "text_key", "start", "license", "share", "n_wanted", places.alias("places"))
    )
    placed = enough.select("*", F.inline("places")).drop("places")
    better = placed.groupBy("id", "text_key", "at", "shingle").agg(F.max("share").alias("best"))
    # What a notice has apart from better ones must be enough by itself.
    kept = (
        placed.join(better.select(*[F.col(c).alias(f"b_{c}") for c in better.columns]), F.expr("id <=> b_id and text_key = b_text_key and at = b_at and shingle = b_shingle"))
        .where("share = b_best")
        .groupBy("number", "reference", "id", "license", "start", "share", "n_wanted").agg(F.count_distinct("shingle").alias("own"))
        .where(F.col("own") / F.col("n_wanted") >= containment)
    )
    best = F.min(F.struct((-F.col("share")).alias("share"), "start"))
    declared = declared_licenses(docs, id_col, text_col).select("id", "license", F.lit(1.0).alias("share"), F.col("start_word").alias("start"))
    told = kept.select("id", "license", "share", "start").union(declared)
    return told.groupBy("id", "license").agg(best.alias("best")).select(
        F.col("id").alias(id_col), "license", (-F.col("best.share")).alias("containment"), F.col("best.start").alias("start_word")
    )
