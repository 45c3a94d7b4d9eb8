"""Choosing documents that look like a target collection.

Every document counts its word runs in hashed buckets. A bucket's gain tells how much more of the
target falls into it than of the corpus, and a document's weight is the mean gain of its features.

Weights are summed by bit slices: plane ``j`` of a document has one bit for each bucket, bit ``j``
of the bucket's count, and the gains are cut into planes alike, positive and negative ones apart.
The set bits that two planes share, times the two planes' powers of two, add up to the exact sum.

Adding Gumbel noise to the weights and keeping the highest draws documents without replacement,
each in proportion to the exponential of its weight.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosslink.llm.batches import slices
from crosslink.session import durable

BUCKETS = 10_000
SCORE_STEP = 16  # scores are ranked within steps of this width
#: Bytes of words as they are (A-Z in lower case), all others as a space.
WORD_BYTES = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def bucket_counts(text: bytes | None, longest: int = 1, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """How many words a text has, and how many runs of 1 to ``longest`` words fall into each bucket."""
    words = (text or b"").translate(WORD_BYTES).split()
    counts = np.zeros(buckets, dtype=np.int64)
    for n in range(1, min(longest, len(words)) + 1):
        runs = words if n == 1 else map(b" ".join, zip(*(words[i:] for i in range(n)), strict=False))
        hashes = np.fromiter(map(zlib.crc32, runs), dtype=np.int64, count=len(words) - n + 1)
        counts += np.bincount(hashes % buckets, minlength=buckets)
    return len(words), counts


def planes(values: np.ndarray) -> np.ndarray:
    """Non-negative numbers as bit planes, one row of 64-bit words for each bit up to the highest used."""
    width = int(values.max(initial=0)).bit_length()
    bits = (values[None, :] >> np.arange(width)[:, None] & 1).astype(np.uint8)
    padded = np.pad(bits, ((0, 0), (0, -len(values) % 64)))
    return np.packbits(padded, axis=1).view(np.uint64).reshape(width, padded.shape[1] // 64)


def shared_sum(a: np.ndarray, b: np.ndarray) -> int:
    """The sum of products of two rows of numbers, given as planes."""
    common = np.bitwise_count(a[:, None, :] & b[None, :, :]).sum(axis=2, dtype=np.int64)
    return int((common << (np.arange(len(a))[:, None] + np.arange(len(b))[None, :])).sum())


def count_features(texts: DataFrame, text_col: str = "text", longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. Tasks add up their own texts first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                total += bucket_counts(text, longest, buckets)[1]
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    parts = texts.select(texts[text_col].cast("binary")).mapInArrow(run, "bucket long, n long")
    found = np.zeros(buckets, dtype=np.int64)
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():  # a row for each bucket at most
        found[bucket] = n
    return found


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which each bucket is more frequent in the target, one count added to each."""
    buckets = len(corpus)
    more = (target + 1.0) * (corpus.sum() + buckets) / ((corpus + 1.0) * (target.sum() + buckets))
    return np.floor(1000 * np.log(more)).astype(np.int64)


def weigh_texts(docs: DataFrame, gain: np.ndarray, id_col: str = "doc_id", text_col: str = "text", longest: int = 1) -> DataFrame:
    """A row ``(id, n_words, n_features, weight)`` for each text; the weight is the mean gain, rounded down."""
    shared = docs.sparkSession.sparkContext.broadcast((planes(np.maximum(gain, 0)), planes(np.maximum(-gain, 0))))
    buckets = len(gain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        more, less = shared.value
        for batch in slices(batches):
            rows = []
            for text in batch.column(1).to_pylist():
                n_words, counts = bucket_counts(text, longest, buckets)
                own, n = planes(counts), int(counts.sum())
                rows.append((n_words, n, (shared_sum(own, more) - shared_sum(own, less)) // n if n else 0))
            columns = [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [id_col, "n_words", "n_features", "weight"])

    kind = docs.schema[id_col].dataType.simpleString()
    chosen = docs.select(docs[id_col], docs[text_col].cast("binary"))
    return chosen.mapInArrow(run, f"`{id_col}` {kind}, n_words long, n_features long, weight long")


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate, rounded down, that follows from the key alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(chance)))


def resample(
    docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
    percent: int = 10, least_words: int = 20, longest: int = 1, buckets: int = BUCKETS, seed: int = 2024,
) -> DataFrame:
    """Draw documents by how much they resemble the target: ``(id, n_words, n_features, weight, score, rank)``.

    Of the documents with ``least_words`` words or more, ``percent`` in a hundred are drawn and
    ranked from 1, highest score first, smaller ids first among equals; ``rank`` is null for all
    others. Null and empty texts have no features and weight 0. Rows with a repeated id are drawn
    one by one, rows without an id share one draw of noise. An empty target or an empty table is
    no error, and further columns of ``docs`` are left out.
    """
    gain = gains(count_features(docs, text_col, longest, buckets), count_features(target, target_text_col, longest, buckets))
    weighed = weigh_texts(docs, gain, id_col, text_col, longest)
    scored = durable(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col(id_col), seed)))
    fit, step = F.col("n_words") >= least_words, F.floor(F.col("score") / SCORE_STEP)
    # Scores lie in a narrow range, so the steps are few however many documents there are.
    steps = sorted(scored.where(fit).groupBy(step.alias("step")).count().collect(), reverse=True)
    wanted, before, ahead = sum(n for _, n in steps) * percent // 100, 0, []
    for value, n in steps:
        if before < wanted:
            ahead.append((value, before))
        before += n
    places = docs.sparkSession.createDataFrame(ahead, "step long, ahead long")
    placed = scored.withColumn("step", F.when(fit, step)).join(F.broadcast(places), "step", "left")
    place = F.col("ahead") + F.row_number().over(Window.partitionBy("step").orderBy(F.desc("score"), id_col, "n_features", "weight"))
    columns = [id_col, "n_words", "n_features", "weight", "score"]
    drawn = placed.where("ahead is not null").withColumn("place", place)
    return drawn.select(*columns, F.when(F.col("place") <= wanted, F.col("place")).alias("rank")).union(
        placed.where("ahead is null").select(*columns, F.lit(None).cast("long").alias("rank"))
    )
