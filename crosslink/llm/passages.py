"""Finding where texts share word shingles with a set of reference passages.

A passage that resembles a reference in its word shingles shares at least one shingle with it.
So one pass over all texts looks every shingle up in an index of the references' shingles, and
only around hits are windows of text cut out for the caller to compare. The words of a text
stay within its task; nothing but the windows is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
BROADCAST_SHINGLES = 1_000_000  # about 50 MB in memory; more references are taken in several passes


def normal_words(text: Column) -> Column:
    """Lower-case runs of letters and digits; null gives none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingles(words: Column, width: Column) -> Column:
    """The hash of every run of ``width`` words, repeats included."""
    return F.transform(F.sequence(F.lit(1), F.size(words) - width + 1), lambda i: F.xxhash64(F.slice(words, i, width)))


def reference_passages(references: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(reference, words, n_words, width, shingles)`` for each reference that has a word.

    Shingles have five words; a shorter reference has a single one of all its words.
    """
    cut = references.select(references[id_col].alias("reference"), normal_words(references[text_col]).alias("words"))
    sized = cut.where(F.size("words") > 0).withColumns({"n_words": F.size("words"), "width": F.least(F.size("words"), F.lit(SHINGLE))})
    return sized.withColumn("shingles", shingles(F.col("words"), F.col("width")))


def shingle_hits(docs: DataFrame, id_col: str, text_col: str, references: DataFrame, *by: str) -> DataFrame:
    """Where texts have a shingle of a reference: ``(id, text_key, words, at, shingle, offset, n_words, *by)``.

    ``at`` and ``offset`` are the word positions in the text and in the reference, and ``by``
    names further columns of ``references``.
    """
    names = ["n_words", *[name for name in by if name != "n_words"]]
    index = references.select("reference", "n_words", "width", F.posexplode("shingles").alias("offset", "shingle"))
    widths = [row.width for row in index.select("width").distinct().collect()]  # 1 to 5
    passes = -(-index.count() // BROADCAST_SHINGLES)
    texts = docs.select(docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("text_key"), normal_words(docs[text_col]).alias("words"))

    def hits(width: int, turn: int) -> DataFrame:
        part = index.where((F.col("width") == width) & (F.pmod(F.xxhash64("reference"), F.lit(passes)) == turn)).select("shingle", "offset", *names)
        each = texts.where(F.size("words") >= width).select("*", F.explode(F.sequence(F.lit(0), F.size("words") - width)).alias("at"))
        hashed = each.withColumn("shingle", F.xxhash64(*[F.get("words", F.col("at") + k) for k in range(width)]))
        return hashed.join(F.broadcast(part), "shingle").select("id", "text_key", "words", "at", "shingle", "offset", *names)

    parts = [hits(width, turn) for width in widths for turn in range(passes)]
    if not parts:
        return texts.select("*", F.lit(0).alias("at")).limit(0).crossJoin(index.select("shingle", "offset", *names).limit(0))
    return reduce(DataFrame.union, parts)


def windows_at_hits(
    docs: DataFrame, id_col: str, text_col: str, references: DataFrame, starts: Callable[[Column, Column, Column], Column],
    size: Callable[[Column], Column], *by: str,
) -> DataFrame:
    """Windows of text around shingles shared with a reference.

    For a hit, ``starts(position, offset in the reference, reference's words)`` gives the word
    positions at which windows start, and ``size(reference's words)`` their length; both are
    moved to fit the text. Rows ``(id, text_key, start, *by, window)``, each window once;
    ``by`` names columns of ``references`` that tell windows apart.
    """
    length = size(F.col("n_words"))
    begin = F.greatest(F.lit(0), F.least(F.col("start"), F.size("words") - length))
    found = shingle_hits(docs, id_col, text_col, references, *by)
    placed = found.withColumn("start", F.explode(starts(F.col("at"), F.col("offset"), F.col("n_words")))).withColumn("start", begin)
    return placed.select("id", "text_key", "start", *by, F.slice("words", F.col("start") + 1, length).alias("window")).dropDuplicates(["id", "text_key", "start", *by])
