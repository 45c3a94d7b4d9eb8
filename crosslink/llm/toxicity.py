"""Toxic texts, learned from confirmed examples and unlabelled text.

Most texts have no label, and those without one are partly toxic too. Non-negative
positive-unlabelled learning handles this: from the loss that unlabelled texts have as clean
ones it takes what their toxic share (the class prior) adds, and never lets the rest fall
below zero, which would mean learning single texts by heart. The classifier is linear over the
presence of words and word parts that are more frequent in toxic examples.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosslink.llm.batches import only, slices
from crosslink.session import durable

WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
TOXIC_TEXTS, UNLABELLED_TEXTS = 3_000, 6_000
FEATURES = 20_000
LEAST_EXCESS = 5  # standard deviations by which a word part must be more frequent in toxic texts
USUAL_PRIOR = 0.1
ROUNDS, STEP, SHRINK = 300, 0.05, 3e-5
REMEMBERED_WORDS = 400_000


def parts(word: str) -> set[str]:
    """A word with an end mark, and its beginnings of four to eight letters."""
    return {word + "_"} | {word[:n] for n in range(4, 9) if n <= len(word)}


def _features(text: str | None) -> set[str]:
    return {part for word in set(WORD.findall((text or "").lower())) for part in parts(word)}


@dataclass
class ToxicityModel:
    """Weights of word parts; a text's score is the logistic function of their sum."""

    weights: dict[str, float]
    bias: float
    words: dict[str, tuple[str, ...]] = field(default_factory=dict, repr=False)

    def known(self, word: str) -> tuple[str, ...]:
        found = self.words.get(word)
        if found is None:
            if len(self.words) >= REMEMBERED_WORDS:
                self.words.clear()
            found = tuple(part for part in parts(word) if part in self.weights)
            if len(word) <= 40:
                self.words[word] = found
        return found

    def score(self, text: str | None) -> float:
        found = {part for word in set(WORD.findall((text or "").lower())) for part in self.known(word)}
        return float(1 / (1 + np.exp(-np.clip(self.bias + sum(self.weights[part] for part in sorted(found)), -30, 30))))


def count_parts(texts: DataFrame) -> DataFrame:
    """In how many texts of each kind a word part is: ``(part, toxic, others)`` from ``(known, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, rows=64):
            often = (Counter(), Counter())
            for known, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                often[known].update(_features(text))
            parts = list(often[0].keys() | often[1].keys())
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.string()), *[pa.array([often[k][part] for part in parts], pa.int64()) for k in (1, 0)]], ["part", "toxic", "others"])

    found = texts.select("known", "text").mapInArrow(run, "part string, toxic long, others long")
    return found.groupBy("part").agg(F.sum("toxic").alias("toxic"), F.sum("others").alias("others"))


def choose_parts(counts: DataFrame, toxic_texts: int, other_texts: int, prior: float) -> list[str]:
    """The word parts that are most clearly more frequent in toxic texts than usual.

    A part that no clean text has is ``1 / prior`` times as frequent in toxic texts.
    """
    usual = F.col("others") / F.lit(other_texts) * F.lit(toxic_texts)
    excess = (F.col("toxic") - F.col("usual")) / F.sqrt(F.col("usual") + 1)
    clear = counts.withColumn("usual", usual).where(F.col("toxic") > F.col("usual") / (2 * prior)).select("part", excess.alias("excess"))
    return [row.part for row in clear.where(F.col("excess") > LEAST_EXCESS).orderBy(F.desc("excess"), "part").limit(FEATURES).collect()]


def number_parts(texts: DataFrame, parts: list[str]) -> DataFrame:
    """The chosen word parts of each text by number: ``(known, numbers)`` from ``(known, text)``."""
    shared = texts.sparkSession.sparkContext.broadcast({part: i for i, part in enumerate(parts)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value
        for batch in slices(batches, rows=64):
            rows = [sorted(number[part] for part in _features(text) if part in number) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.int32()))], ["known", "numbers"])

    return texts.select("known", "text").mapInArrow(run, "known boolean, numbers array<int>")


def train(rows: list[np.ndarray], is_toxic: np.ndarray, n_parts: int, prior: float) -> tuple[np.ndarray, float]:
    """Weights and bias from the parts of texts known to be toxic and of texts of which a share ``prior`` is."""
    columns = np.concatenate([np.asarray(row, dtype=np.int64) for row in rows])
    row_of = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
    n_toxic, n_others = int(is_toxic.sum()), int((~is_toxic).sum())
    weights, bias = np.zeros(n_parts), 0.0
    moments = [np.zeros(n_parts + 1), np.zeros(n_parts + 1)]
    for turn in range(1, ROUNDS + 1):
        margin = bias + np.bincount(row_of, weights=weights[columns], minlength=len(rows))
        chance = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        as_clean = np.logaddexp(0, margin)
        clean_risk = as_clean[~is_toxic].mean() - prior * as_clean[is_toxic].mean()
        # The slope of the risk for each text: toxic texts as toxic, and the clean rest of the others.
        slope = np.where(is_toxic, prior * (chance - 1) / n_toxic, 0.0)
        clean_slope = np.where(is_toxic, -prior * chance / n_toxic, chance / n_others)
        slope = slope + clean_slope if clean_risk >= 0 else -clean_slope
        total = np.append(np.bincount(columns, weights=slope[row_of], minlength=n_parts) + SHRINK * weights, slope.sum())
        moments = [0.9 * moments[0] + 0.1 * total, 0.999 * moments[1] + 0.001 * total**2]
        move = STEP * (moments[0] / (1 - 0.9**turn)) / (np.sqrt(moments[1] / (1 - 0.999**turn)) + 1e-8)
        weights, bias = weights - move[:-1], bias - float(move[-1])
    return weights, bias


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", toxic_col: str = "toxic",
    toxic_texts: int = TOXIC_TEXTS, unlabelled_texts: int = UNLABELLED_TEXTS,
) -> ToxicityModel:
    """Learn from the texts in ``docs`` that ``labels`` marks as toxic (1) and from texts of any kind.

    At most ``toxic_texts`` and ``unlabelled_texts`` are used, chosen by a hash of their ids. Their
    word parts are counted and numbered by the cluster, and only the numbers come here to be
    learned from. The class prior is the share of toxic texts among all labels.
    """
    marked = labels.select(labels[id_col].alias("id"), labels[toxic_col].alias("toxic")).where("id is not null and toxic is not null")
    share = marked.agg(F.avg("toxic")).first()[0]
    prior = float(np.clip(share if share is not None else USUAL_PRIOR, 0.001, 0.9))
    pick = lambda rows, n: rows.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(n)
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).where("id is not null")
    picked = pick(marked.where("toxic = 1"), toxic_texts).withColumn("known", F.lit(True)).union(pick(texts, unlabelled_texts).withColumn("known", F.lit(False)))
    chosen = texts.join(F.broadcast(durable(picked)), "id").select("known", "text")
    sizes = {row["known"]: row["count"] for row in chosen.groupBy("known").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel({}, float(np.log(prior / (1 - prior))))
    parts = choose_parts(count_parts(chosen), sizes[True], sizes[False], prior)
    found = number_parts(chosen, parts).toArrow()
    weights, bias = train(found["numbers"].to_numpy(), found["known"].to_numpy(), len(parts), prior)
    return ToxicityModel({part: float(w) for part, w in zip(parts, weights, strict=True)}, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text: a row ``(id, score)`` for each input row, from 0 to 1.

    A null text scores like an empty one. Rows with a null or repeated id are scored like all
    others, an empty table gives an empty result, and further columns of ``docs`` are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ToxicityModel(*shared.value)
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(own.score, batch.column(1).to_pylist()), pa.float64())], [id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return only(docs, id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, score double")
