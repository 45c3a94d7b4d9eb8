"""Near-duplicate groups of documents by SimHash fingerprints that differ in a few bits.

A fingerprint is cut into two halves. Two fingerprints that differ in at most two bits differ
in at most one bit in one of the halves, so they share a deletion variant: that half with one
bit left out. Every distinct fingerprint is indexed under its 64 variants; fingerprints under
an equal variant are candidates, and the whole distance decides.

* A variant with two fingerprints gives one candidate pair, which is verified.
* A crowded variant, as large groups of near copies make them, would give all pairs of its
  members. Its members are linked through the fingerprints one bit away instead: two
  fingerprints are at most two bits apart exactly if some fingerprint is at most one bit from
  both, so each member meets the others under its 65 neighbours and no pairs are made.

Only distinct fingerprints take part, so exact copies cost nothing beyond their own row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosslink.llm.batches import only, slices
from crosslink.operators.graph import connected_components
from crosslink.session import durable

SEED = 42
BITS = 64
CHUNK = 65_536


def fingerprint(text: str, words: int = 3) -> int:
    """SimHash of the word shingles of a text, repeats included; a text without words gives 0.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. A text
    with fewer words than a shingle has one shingle of all its words. A bit is set if more
    than half of the shingles' hashes have it.
    """
    tokens = text.encode().lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)), strict=False)) if len(tokens) >= words else iter([b" ".join(tokens)])
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(shingle, SEED) for shingle in shingles], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), CHUNK):
        part = hashes[start : start + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """A row ``(id, fingerprint long)`` for each document; the 64 bits are read as a signed number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([fingerprint(text or "", words) for text in batch.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], [id_col, "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return only(docs, id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, fingerprint long")


def _bit(i: int) -> int:
    """Bit ``i`` alone, as a signed 64-bit number."""
    return (1 << i) if i < BITS - 1 else -(1 << i)


def _variants(fingerprint: Column) -> Column:
    """The deletion variants of both halves: the half's other 31 bits, marked with the bit left out."""
    halves = [fingerprint.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(fingerprint, 32)]
    return F.array(*[halves[i // 32].bitwiseAND(F.lit(0xFFFFFFFF ^ (1 << i % 32))) + F.lit(i << 32) for i in range(BITS)])


def _neighbours(fingerprint: Column) -> Column:
    """The fingerprint itself and the 64 that are one bit away."""
    return F.array(fingerprint, *[fingerprint.bitwiseXOR(F.lit(_bit(i))) for i in range(BITS)])


def fingerprint_links(distinct: DataFrame, distance: int = 2) -> DataFrame:
    """Edges ``(src, dst)`` that connect fingerprints at most ``distance`` (0 to 2) bits apart.

    ``distinct`` has one ``fingerprint`` per row. Every edge is a close pair. Not every close
    pair gets an edge of its own, but each is connected through edges.
    """
    if distance not in (0, 1, 2):
        raise ValueError("the index finds fingerprints that differ in 0, 1 or 2 bits")
    if distance == 0:
        return distinct.select(F.col("fingerprint").alias("src"), F.col("fingerprint").alias("dst")).limit(0)
    indexed = distinct.select("fingerprint", F.explode(_variants(F.col("fingerprint"))).alias("variant"))
    shared = durable(
        indexed.groupBy("variant")
        .agg(F.count("*").alias("n"), F.min("fingerprint").alias("src"), F.max("fingerprint").alias("dst"))
        .where("n > 1")
    )
    apart = F.bit_count(F.col("src").bitwiseXOR(F.col("dst")))
    pairs = shared.where((F.col("n") == 2) & (apart <= distance)).select("src", "dst")
    # Crowded variants grow in number with the corpus: their join is never planned as a broadcast.
    full = shared.where("n > 2").select("variant").hint("merge")
    crowded = durable(indexed.join(full, "variant", "left_semi").select("fingerprint").distinct())
    if distance == 2:
        near = _neighbours(F.col("fingerprint"))
    else:  # all that share the other 63 bits are one bit apart
        near = F.array(*[F.struct(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(~_bit(i)))) for i in range(BITS)])
    met = crowded.select("fingerprint", F.explode(near).alias("near"))
    first = met.groupBy("near").agg(F.min("fingerprint").alias("src"), F.max("fingerprint").alias("last")).where("src < last")
    stars = met.join(first, "near").where("fingerprint > src").select("src", F.col("fingerprint").alias("dst"))
    return pairs.unionByName(stars).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked: a row ``(id, fingerprint long, component_id)`` each.

    ``component_id`` is the smallest id that can be reached over links of at most ``distance``
    bits, the document's own included. Null, empty and blank texts all have fingerprint 0 and
    are linked like any others. Rows with a repeated id each get a row; a null id is never the
    smallest unless a group has no other. An empty table gives an empty result, and further
    columns of ``docs`` are left out.
    """
    signed = durable(fingerprints(docs, id_col, text_col, words))
    distinct = durable(signed.groupBy("fingerprint").agg(F.min(id_col).alias("least")))
    links = durable(fingerprint_links(distinct.select("fingerprint"), distance))
    linked = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    groups = connected_components(linked, links).select(F.col("node").alias("fingerprint"), "group_id")
    grouped = distinct.join(groups, "fingerprint", "left").withColumn("group_id", F.coalesce("group_id", "fingerprint"))
    least = grouped.groupBy("group_id").agg(F.min("least").alias("component_id"))
    named = grouped.join(least, "group_id").select("fingerprint", "component_id")
    return signed.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def as_hex(fingerprint: Column) -> Column:
    """A fingerprint as 16 lowercase hex digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")
