"""Documents that contain passages of a benchmark.

Windows as long as a benchmark item are cut from the texts wherever they share a word shingle
with one; a window without a common shingle has no similarity at all. Each window gets a SimHash
of its shingles, which finds the items of its length: it is looked up by its eight blocks among
all variants of the items' blocks within two bits. Two fingerprints at most 23 bits apart always
agree that closely in one block, so none within the radius is missed. Windows of the least
similarity that counts differ in ten bits on average and lie beyond the radius once in 100,000 times.
The share of common shingles, weighted by how often they occur, decides.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosslink.llm.passages import reference_passages, windows_at_hits, shingles
from crosslink.session import durable

SIMILARITY = 0.8
RADIUS = 23
BLOCKS, BLOCK_BITS = 8, 8
MASKS = [sum(1 << b for b in bits) for n in range(RADIUS // BLOCKS + 1) for bits in combinations(range(BLOCK_BITS), n)]


def simhash(hashes: Column) -> Column:
    """A bit is set if more than half of the hashes have it."""
    bits = F.array(*[F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)])
    major = F.filter(bits, lambda bit: 2 * F.size(F.filter(hashes, lambda h: h.bitwiseAND(bit) != 0)) > F.size(hashes))
    return F.aggregate(major, F.lit(0).cast("long"), lambda done, bit: done.bitwiseOR(bit))


def _blocks(fingerprint: Column, masks: list[int]) -> Column:
    """The fingerprint's blocks, each with the given bits flipped."""
    block = lambda i: F.shiftrightunsigned(fingerprint, i * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))
    return F.array(*[F.struct(F.lit(i).alias("i"), block(i).bitwiseXOR(F.lit(mask)).alias("value")) for i in range(BLOCKS) for mask in masks])


def weighted_similarity(a: Column, b: Column) -> Column:
    """Common shingles over all shingles of both, counting repeats."""
    times = lambda hashes, h: F.size(F.filter(hashes, lambda x: x == h))
    common = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, h: n + F.least(times(a, h), times(b, h)))
    return common / (F.size(a) + F.size(b) - common)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
    similarity: float = SIMILARITY,
) -> DataFrame:
    """Benchmark passages in documents: a row ``(id, item, similarity, start_word, n_words)`` for each pair.

    A document has an item if a window of it, as long as the item, has at least the given
    similarity in five-word shingles (items of fewer words: all words); the best window is
    told, the first of equals. Case, punctuation and white space don't matter. Null and empty
    texts and items match nothing. Rows with a repeated id count as one document; rows without
    an id are told together under null, and so are items. Empty tables give an empty result, and
    further columns are left out.
    """
    # Numbers stand for the items, whose ids may be null.
    numbered = reference_passages(benchmark, item_col, item_text_col).withColumnRenamed("reference", "item").withColumn("reference", F.monotonically_increasing_id())
    items = durable(numbered.withColumn("item_hash", simhash(F.col("shingles"))))
    windows = windows_at_hits(docs, id_col, text_col, items, lambda at, offset, n: F.array(at - offset), lambda n: n, "n_words", "width")
    hashed = windows.withColumn("shingles", shingles(F.col("window"), F.least("width", F.size("window")))).drop("window")
    found = durable(hashed.select(F.monotonically_increasing_id().alias("number"), "*", simhash(F.col("shingles")).alias("hash")))
    index = items.select("reference", "n_words", "item_hash", F.explode(_blocks(F.col("item_hash"), MASKS)).alias("block"))
    near = (
        found.select("number", "n_words", "hash", F.explode(_blocks(F.col("hash"), [0])).alias("block"))
        .join(index, ["n_words", "block"])
        .where(F.bit_count(F.col("hash").bitwiseXOR(F.col("item_hash"))) <= RADIUS)
        .select("number", "reference")
        .distinct()
    )
    known = items.select("reference", "item", F.col("shingles").alias("wanted"))
    scored = found.join(near, "number").join(known, "reference").withColumn("similarity", weighted_similarity(F.col("shingles"), F.col("wanted")))
    best = F.max_by(F.struct("similarity", "start", "n_words"), F.struct("similarity", -F.col("start")))
    return (
        scored.where(F.col("similarity") >= similarity)
        .groupBy("id", "item")
        .agg(best.alias("best"))
        .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "best.similarity", F.col("best.start").alias("start_word"), "best.n_words")
    )
