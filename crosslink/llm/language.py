"""Language of texts by rank-order profiles of character n-grams.

A language's profile is the list of its most frequent n-grams (one to three letters, word edges
included) in order. A text's own list is compared with each: every n-gram adds how many places
it is off, or the most possible if the profile lacks it. The closest profile names the language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosslink.llm.batches import only, slices

WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
PLACES = 400
TEXTS_PER_LANGUAGE = 3_000
UNDETERMINED = "und"
REMEMBERED_WORDS = 300_000


def ngrams(word: str) -> list[str]:
    edged = f"_{word}_"
    return [edged[i : i + n] for n in (1, 2, 3) for i in range(len(edged) - n + 1) if edged[i : i + n] != "_"]


def codes(word: str) -> np.ndarray:
    """The word's n-grams as numbers that sort like the n-grams themselves."""
    letters = np.frombuffer(f"_{word}_".encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    second = letters[1:] << 21
    return np.concatenate([letters[1:-1] << 42, (letters[:-1] << 42) | second, (letters[:-2] << 42) | second[:-1] | letters[2:]])


def code(gram: str) -> int:
    return sum(ord(letter) << shift for letter, shift in zip(gram, (42, 21, 0)))


@dataclass
class Profiles:
    """The ranked n-grams of each language, the languages with most texts first."""

    ranked: dict[str, list[str]]
    words: dict[str, np.ndarray] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        self.languages = list(self.ranked)
        self.known = np.array(sorted({code(gram) for grams in self.ranked.values() for gram in grams}), dtype=np.int64)
        self.places = np.full((len(self.languages), len(self.known) + 1), -1)  # the last column is for unknown n-grams
        for row, grams in zip(self.places, self.ranked.values(), strict=True):
            row[np.searchsorted(self.known, [code(gram) for gram in grams])] = np.arange(len(grams))

    def _codes(self, word: str) -> np.ndarray:
        found = self.words.get(word)
        if found is None:
            if len(self.words) >= REMEMBERED_WORDS:
                self.words.clear()
            found = codes(word)
            if len(word) <= 40:
                self.words[word] = found
        return found

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and how well it fits, from 0 to 1; ties go to the language with more texts."""
        counts = Counter(WORD.findall((text or "").lower()))
        if not counts or not self.languages:
            return UNDETERMINED, 0.0
        grams = [self._codes(word) for word in counts]
        times = np.repeat(np.fromiter(counts.values(), float, len(counts)), [len(g) for g in grams])
        distinct, which = np.unique(np.concatenate(grams), return_inverse=True)
        own = distinct[np.argsort(-np.bincount(which, weights=times), kind="stable")[:PLACES]]
        column = np.searchsorted(self.known, own)
        column[np.append(self.known, -1)[column] != own] = len(self.known)
        there = self.places[:, column]
        off = np.where(there < 0, PLACES, np.abs(there - np.arange(len(own)))).sum(axis=1)
        best = int(off.argmin())
        return self.languages[best], 1 - float(off[best]) / (PLACES * len(own))


def fit_profiles(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", texts_per_language: int = TEXTS_PER_LANGUAGE
) -> Profiles:
    """Learn profiles from labelled texts; rows without a language or text are left out.

    About ``texts_per_language`` texts of each language are read, chosen by a hash of their
    ids, all of them where there are fewer.
    """
    labelled = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), docs[lang_col].alias("lang")).where("text is not null and lang is not null")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"))  # a row for each language
    share = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) * F.col("n") < texts_per_language * 1_000_000
    chosen = labelled.join(F.broadcast(sizes), "lang").where(share).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = {}
        for batch in slices(batches):
            for lang, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                found.setdefault(lang, Counter()).update(WORD.findall(text.lower()))
        for lang, words in found.items():
            grams: Counter = Counter()
            for word, n in words.items():
                for gram in ngrams(word):
                    grams[gram] += n
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(grams), "gram": list(grams), "n": list(grams.values())})

    grams = chosen.mapInArrow(count, "lang string, gram string, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = grams.withColumn("place", F.row_number().over(order)).where(F.col("place") <= PLACES)
    ranked: dict[str, list[str]] = {row.lang: [] for row in sizes.orderBy(F.desc("n"), "lang").collect()}
    for row in top.orderBy("lang", "place").collect():
        ranked[row.lang].append(row.gram)
    return Profiles({lang: grams for lang, grams in ranked.items() if grams})


def predict_languages(docs: DataFrame, profiles: Profiles, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Name the language of every text: a row ``(id, lang_pred, score)`` for each input row.

    A null text or one without letters is ``und`` with score 0, and so is every text if nothing
    was learned. Rows with a null or repeated id are judged like all others, an empty table gives
    an empty result, and further columns of ``docs`` are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles.ranked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Profiles(shared.value)
        for batch in slices(batches):
            langs, scores = zip(*map(own.predict, batch.column(1).to_pylist()), strict=True)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], [id_col, "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return only(docs, id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, lang_pred string, score double")
