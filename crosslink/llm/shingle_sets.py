"""Documents linked by the share of word shingles they have in common, exactly.

Two sets that are similar enough share one of their first shingles under any common order, rare
ones first here. An index lists for each such shingle the sets that have it, in blocks by size and
position. Two blocks are skipped at once if no sets of their sizes can have enough in common when
they meet at these positions.

Sets that are nearly equal would meet in many lists, each pair again and again, so relations come
first: each set gets a similar one as its reference, and what it has apart from that is counted.
The sets that resemble most others are chosen for this, so that the copies of a text that was
changed here and there all get the text itself.

* Lists in which all sets are connected already are dropped.
* In the others a set is looked up under its reference, which a list has once for all its sets.
  Sketches of both references rule most pairs out. What two references have in common, plus what
  two sets have apart from theirs, bounds what these sets have in common. Only sets that the bound
  doesn't decide, and that are not connected by now, are compared themselves.

So a large group of near copies costs about one comparison for each of them, and no link between
different groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosslink.llm.batches import slices
from crosslink.operators.graph import connected_components
from crosslink.session import durable

RELATIONS, MINIMA, ROWS = 20, 24, 6  # under each of 20 values, made of 6 of 24 minimum hashes, sets look for a similar one
SAMPLE_TEXTS = 20_000  # texts from which frequent shingles are learned; they only decide the order
FREQUENT = 20  # texts of the sample that a frequent shingle is in
SPREAD = 64  # tasks over which the list of a frequent shingle is dealt
BLOCK = 256
BROADCAST_TEXTS = 2_000_000

_ODD = (2 * np.random.default_rng(7).integers(0, 1 << 63, 64, dtype=np.uint64) + 1).astype(np.uint64)


def shingle_hashes(text: bytes | None, words: int = 5) -> np.ndarray:
    """The distinct hashes of a text's word shingles, in order; a shorter text has one of all its words."""
    found = (text or b"").lower().split()
    if not found:
        return np.zeros(0, dtype=np.uint64)
    words = min(words, len(found))
    each = np.fromiter(map(xxhash.xxh64_intdigest, found), dtype=np.uint64, count=len(found))
    mixed = np.full(len(each) - words + 1, words, dtype=np.uint64)
    for k in range(words):
        mixed = (mixed ^ mixed >> np.uint64(29)) * _ODD[0] + each[k : len(each) - words + 1 + k]
    mixed = (mixed ^ mixed >> np.uint64(32)) * _ODD[1]
    return np.unique(mixed ^ mixed >> np.uint64(29))


def set_key(hashes: np.ndarray) -> int:
    return xxhash.xxh64_intdigest(hashes.tobytes()) - (1 << 63)


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def prefix_length(n: int, percent: int) -> int:
    """How many shingles of a set, the first under any order, meet one of every set similar enough."""
    return n - -(-percent * n // 100) + 1


def _similar(common: Column, a: Column, b: Column, percent: int) -> Column:
    return common * (100 + percent) >= percent * (a + b)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Bits that say whether an odd number of hashes fell on them, as 64-bit words.

    Two sets differ in at least as many hashes as their sketches differ in bits. There are two to
    four bits for each hash, a power of two, so that a longer sketch can be folded.
    """
    bits = max(256, 1 << (2 * len(hashes) - 1).bit_length())
    odd = np.bincount((hashes % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def differing_bits(a: Column, b: Column) -> Column:
    """In how many bits two sketches differ at least; nothing is said of sets of very different size."""
    size = F.least(F.size(a), F.size(b))
    differ = lambda x, y: x.bitwiseXOR(y)
    folded = lambda x: F.when(F.size(x) == size, x).when(F.size(x) == 2 * size, F.zip_with(F.slice(x, 1, size), F.slice(x, size + 1, size), differ))
    return F.coalesce(F.aggregate(F.zip_with(folded(a), folded(b), differ), F.lit(0), lambda n, bits: n + F.bit_count(bits)), F.lit(0))


def _relations(hashes: np.ndarray) -> np.ndarray:
    """Values that two sets share the more often the more similar they are."""
    least = np.array([(hashes * odd).min() for odd in _ODD[2 : 2 + MINIMA]])
    rng = np.random.default_rng(11)
    chosen = np.array([rng.choice(MINIMA, ROWS, replace=False) for _ in range(RELATIONS)])
    return _signed(((least ^ least >> np.uint64(31))[chosen] * _ODD[30 : 30 + ROWS]).sum(axis=1, dtype=np.uint64))


def _most_common() -> Column:
    """What two sets have in common at most, by sizes and sketches (n_a, n_b, sketch_a, sketch_b)."""
    return F.least("n_a", "n_b", F.floor((F.col("n_a") + F.col("n_b") - differing_bits(F.col("sketch_a"), F.col("sketch_b"))) / 2))


def _sign(texts: DataFrame, words: int) -> DataFrame:
    """``(id, text_key, n, key, sketch, relations)``: size, identity, sketch and relation values of each text's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [shingle_hashes(text, words) for text in batch.column(2).to_pylist()]
            n, key = pa.array(map(len, found), pa.int64()), pa.array(map(set_key, found), pa.int64())
            sketches, relations = (pa.array([f(hashes) if len(hashes) else [] for hashes in found], pa.list_(pa.int64())) for f in (sketch, _relations))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), n, key, sketches, relations], names)

    names = ["id", "text_key", "n", "key", "sketch", "relations"]
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, text_key long, n long, key long, sketch array<long>, relations array<long>")


def _frequent(texts: DataFrame, words: int) -> np.ndarray:
    """Hashes of shingles that many texts have, the most frequent last."""
    share = min(1.0, SAMPLE_TEXTS / max(texts.count(), 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [shingle_hashes(text, words) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(_signed(np.concatenate(found)))], ["shingle"])

    chosen = texts.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))).select("text")
    counted = chosen.mapInArrow(run, "shingle long").groupBy("shingle").count().where(F.col("count") >= FREQUENT)
    return np.array([row.shingle for row in counted.orderBy("count", "shingle").collect()], dtype=np.int64).view(np.uint64)


def _first_shingles(texts: DataFrame, words: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """Index entries ``(shingle, spread, reference, group, n, at)`` of every set, ``at`` being the position in the order.

    ``texts`` has text, reference and group; sets without these two are their own.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.argsort(shared.value)
        known, seen = shared.value[order], set()
        for batch in slices(batches):
            parts = []
            for text, reference, group in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                hashes = shingle_hashes(text, words)
                key = set_key(hashes)
                if not len(hashes) or key in seen:
                    continue
                seen.add(key)
                rank = np.full(len(hashes), -1)
                if len(known):
                    place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                    rank = np.where(known[place] == hashes, order[place], -1)
                first = np.argsort(rank, kind="stable")[: prefix_length(len(hashes), percent)]
                spread = np.where(rank[first] >= 0, key % SPREAD, -1)
                same = [np.full(len(first), key if x is None else x) for x in (reference, group, len(hashes))]
                parts.append((_signed(hashes[first]), spread, *same, np.arange(len(first))))
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*parts, strict=True)], names)

    names = ["shingle", "spread", "reference", "group", "n", "at"]
    return texts.select("text", "reference", "group").mapInArrow(run, ", ".join(f"{name} long" for name in names))


def _shared(entries: DataFrame) -> DataFrame:
    """Entries of shingles that sets of several groups have.

    The lists of frequent shingles are dealt over tasks and all stay, and so do the few that a
    batch doesn't hold whole.
    """
    names = entries.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle, spread, group = (batch.column(name).to_numpy() for name in ("shingle", "spread", "group"))
            if not len(shingle):
                continue
            starts = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))
            mixed = np.minimum.reduceat(group, starts) != np.maximum.reduceat(group, starts)
            mixed[[0, -1]] = True
            kept = np.repeat(mixed, np.diff(np.append(starts, len(shingle)))) | (spread >= 0)
            yield batch.filter(pa.array(kept))

    dealt = entries.repartition("shingle", "spread").sortWithinPartitions("shingle")
    return dealt.mapInArrow(run, ", ".join(f"{name} long" for name in names))


def _meetings(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of references whose sets meet in a list and may be similar.

    ``entries`` has shingle, n, at, group and reference.
    """
    size, place = F.floor(F.log2("n") * 3), F.floor(F.col("at") * 20 / F.col("n"))  # sets of a block differ by a quarter in size at most
    bounds = [F.min("n").alias("n"), F.max("n").alias("n_most"), F.max(F.col("n") - F.col("at")).alias("left")]
    under = entries.groupBy("shingle", size.alias("size"), place.alias("place"), "group", "reference").agg(*bounds)
    mixed = under.groupBy("shingle").agg(F.min("group").alias("g"), F.max("group").alias("h"), F.ceil(F.count("*") / BLOCK).alias("parts")).where("g < h")
    part = F.pmod(F.xxhash64("reference", "size", "place"), "parts")
    listed = under.join(mixed.select("shingle", "parts"), "shingle").withColumn("part", part)
    blocks = listed.groupBy("shingle", "part", F.struct("size", "place", "part").alias("block")).agg(
        F.min("n").alias("least"), F.max("n_most").alias("most"), F.max("left").alias("left"), F.max("parts").alias("parts"),
        F.collect_list(F.struct("n", "left", "group", "reference")).alias("sets"),
    )
    # Each part of a long list meets the whole list in a task of its own.
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    others = blocks.select("shingle", every.alias("part"), *[F.col(name).alias(f"{name}2") for name in ("block", "least", "most", "left", "sets")])
    enough = lambda left, left2, n, n2: _similar(F.least(left, left2), n, n2, percent)
    near = (
        (F.col("block") <= F.col("block2"))
        & (F.col("most") * 100 >= F.col("least2") * percent) & (F.col("most2") * 100 >= F.col("least") * percent)
        & enough(F.col("left"), F.col("left2"), F.col("least"), F.col("least2"))
    )

    def partners(x: Column) -> Column:
        fit = F.filter("sets2", lambda y: (x["group"] != y["group"]) & enough(x["left"], y["left"], x["n"], y["n"]))
        return F.transform(fit, lambda y: F.struct(F.least(x["reference"], y["reference"]).alias("a"), F.greatest(x["reference"], y["reference"]).alias("b")))

    pairs = F.array_distinct(F.flatten(F.transform("sets", partners)))
    return blocks.join(others, ["shingle", "part"]).where(near).select(F.explode(pairs).alias("pair")).select("pair.*").distinct()


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by common word shingles: a row ``(id, n_shingles, component_id)`` each.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. Two
    documents are linked if the shingles both have are at least ``percent`` hundredths of those
    either has. ``component_id`` is the smallest id reachable over links, the document's own
    included. Null, empty and blank texts have no shingles and are linked with nothing. Rows with
    a repeated id each get a row; a null id is never the smallest unless a group has no other. An
    empty table gives an empty result, and further columns are left out.
    """
    plain = docs.select(docs[id_col].alias("id"), docs[text_col].cast("binary").alias("text"))
    texts = plain.select("id", F.xxhash64("text").alias("text_key"), "text")
    signed = durable(_sign(texts, words))
    smallest = [F.min(name).alias(name) for name in ("text_key", "n", "sketch", "relations")]
    sets = durable(signed.where("n > 0").groupBy("key").agg(*smallest, F.min("id").alias("least")))

    few = lambda found: F.broadcast(found) if found.count() <= BROADCAST_TEXTS else found

    def shingles_of(keys: DataFrame) -> DataFrame:
        """The sets themselves, made anew from the texts."""
        wanted = durable(sets.join(keys, "key", "left_semi").select("text_key"))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                found = [shingle_hashes(text, words) for text in batch.column(0).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(map(set_key, found), pa.int64()), pa.array(map(_signed, found), pa.list_(pa.int64()))], ["key", "shingles"])

        found = texts.join(few(wanted), "text_key", "left_semi").select("text").mapInArrow(run, "key long, shingles array<long>")
        return found.groupBy("key").agg(F.any_value("shingles").alias("shingles"))

    def compared(pairs: DataFrame) -> DataFrame:
        """``(a, b, n_a, n_b, common)`` for pairs of sets; ``common`` is exact where it can be enough, else a bound."""
        pairs = few(durable(pairs))
        one, two = (sets.select("key", "n", "sketch").toDF(x, f"n_{x}", f"sketch_{x}").join(pairs, x) for x in ("a", "b"))
        bounded = durable(one.join(two, ["a", "b"]).select("a", "b", "n_a", "n_b", _most_common().alias("most")))
        close = bounded.where(_similar(F.col("most"), F.col("n_a"), F.col("n_b"), percent)).select("a", "b")
        found = durable(shingles_of(close.select(F.col("a").alias("key")).union(close.select("b")).distinct()))
        common = F.size(F.array_intersect("shingles_a", "shingles_b"))
        exact = close.join(found.toDF("a", "shingles_a"), "a").join(found.toDF("b", "shingles_b"), "b").select("a", "b", common.alias("common"))
        return durable(bounded.join(exact, ["a", "b"], "left").select("a", "b", "n_a", "n_b", F.coalesce("common", "most").alias("common")))

    alike = _similar(F.col("common"), F.col("n_a"), F.col("n_b"), percent)
    edges = lambda found: found.where(alike).select(F.col("a").alias("src"), F.col("b").alias("dst"))

    def groups(*links: DataFrame) -> DataFrame:
        every = durable(reduce(DataFrame.union, links))
        nodes = every.select(F.col("src").alias("node")).union(every.select("dst"))
        return durable(connected_components(nodes, every).toDF("key", "group"))

    # Relations: of the sets under the same value, each looks at the one that shares its values with most others.
    under = sets.select("key", F.posexplode("relations").alias("i", "r"))
    shared = under.groupBy("i", "r").agg(F.count("*").alias("sharing")).where("sharing > 1")
    under = durable(under.join(few(durable(shared)), ["i", "r"]))
    typical = under.join(under.groupBy("key").agg(F.sum("sharing").alias("seen")), "key")
    heads = typical.groupBy("i", "r").agg(F.max_by("key", F.struct("seen", "key")).alias("head"))
    related = compared(under.join(few(durable(heads)), ["i", "r"]).where("key != head").select(F.col("key").alias("a"), F.col("head").alias("b")).distinct())
    nearest = F.max_by(F.struct(F.col("b").alias("reference"), (F.col("n_a") - F.col("common")).alias("apart")), F.struct("common", "b"))
    references = durable(related.where(alike).groupBy(F.col("a").alias("key")).agg(nearest.alias("r")).select("key", "r.*"))
    grouped = groups(edges(related))

    # The index: pairs of references that stand for all sets they may link.
    linked = signed.select("text_key", "key").distinct().join(grouped, "key").join(references.select("key", "reference"), "key", "left")
    known = few(durable(linked.select("text_key", F.coalesce("reference", "key").alias("reference"), "group")))
    first = _first_shingles(texts.join(known, "text_key", "left"), words, percent, _frequent(texts, words))
    met = compared(_meetings(durable(_shared(first)), percent))

    # What is still apart: sets whose references are not connected and don't decide.
    grouped = groups(grouped.toDF("src", "dst"), edges(met))
    members = sets.join(references, "key", "left").select(F.coalesce("reference", "key").alias("reference"), "key", "n", F.coalesce("apart", F.lit(0)).alias("apart"), "sketch")
    mine, theirs = (members.toDF(x, *[f"{name}_{x}" for name in members.columns[1:]]) for x in ("a", "b"))
    spread = members.groupBy("reference").agg(F.max("apart").alias("widest"), F.min("n").alias("least"))
    open_pairs = few(durable(met.where(~alike).select("a", "b", "common")))
    for x in ("a", "b"):
        open_pairs = spread.toDF(x, f"widest_{x}", f"least_{x}").join(open_pairs, x).join(grouped.toDF(x, f"group_{x}"), x, "left")
    apart = F.coalesce("group_a", "a") != F.coalesce("group_b", "b")
    may_reach = _similar(F.col("common") + F.col("widest_a") + F.col("widest_b"), F.col("least_a"), F.col("least_b"), percent)
    open_pairs = few(durable(open_pairs.where(apart & may_reach).select("a", "b", "common", "widest_b", "least_b")))
    # First the sets under ``a`` are held against ``b`` itself, which its own sets resemble.
    headed = sets.select("key", "n", "sketch").toDF("b", "n_b", "sketch_b").join(open_pairs, "b")
    near_head = _similar(F.least(_most_common() + F.col("widest_b"), F.col("n_a")), F.col("n_a"), F.col("least_b"), percent)
    reached = headed.join(mine, (headed["a"] == mine["a"]) & near_head).select(headed["a"], headed["b"], "common", "key_a", "n_a", "apart_a", "sketch_a")
    bound = F.least(F.col("common") + F.col("apart_a") + F.col("apart_b"), "n_a", "n_b")
    may_link = _similar(bound, F.col("n_a"), F.col("n_b"), percent) & _similar(_most_common(), F.col("n_a"), F.col("n_b"), percent)
    undecided = reached.join(theirs, (reached["b"] == theirs["b"]) & may_link).select(reached["a"], reached["b"], "key_a", "key_b")
    undecided = undecided.where((F.col("key_a") != F.col("a")) | (F.col("key_b") != F.col("b"))).select(F.col("key_a").alias("a"), F.col("key_b").alias("b")).distinct()
    grouped = groups(grouped.toDF("src", "dst"), edges(compared(undecided)))

    placed = sets.select("key", "least").join(grouped, "key", "left").withColumn("group", F.coalesce("group", "key"))
    named = placed.join(placed.groupBy("group").agg(F.min("least").alias("component_id")), "group").select("key", "component_id")
    found = signed.join(named, "key", "left")
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
