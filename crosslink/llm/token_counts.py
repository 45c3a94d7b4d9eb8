"""Token counts of whole texts under a byte-level tokenizer, without moving pre-tokens around.

A byte-level tokenizer first cuts a text into pre-tokens and then encodes each by itself, so
a text's count is the sum over its pre-tokens. Two tiers give the length of a pre-token:

1. a small table of the corpus's frequent pre-tokens, broadcast to all workers. A pass over
   all texts finds them: each task reports only those that make up a fixed share of one of
   its own slices, so what leaves a task is bounded and no frequent pre-token is missed;
2. a cache in each worker process for all others, filled by the tokenizer itself.

The table only saves time: the counts are exact whatever it holds.
"""

from __future__ import annotations

import json
import os
import uuid
from collections import Counter
from collections.abc import Iterator
from pathlib import Path
from unicodedata import category

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosslink.llm.batches import only, slices

# The cut that byte-level tokenizers with their usual rule make.
PRE_TOKEN = regex.compile(r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
FREQUENT_SHARE = 5_000  # a pre-token is frequent if it is one in so many of some slice
FREQUENT_ENTRIES = 30_000
REMEMBERED = 500_000
LONGEST_KEPT = 48  # longer pre-tokens are counted each time, so that table and caches stay small


class TokenCounter:
    """Counts tokens as the tokenizer of the given JSON text does, without truncation or padding."""

    def __init__(self, definition: str, frequent: dict[str, int] | None = None):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
        from tokenizers import Tokenizer

        parts = json.loads(definition)
        cut = parts.get("pre_tokenizer") or {}
        plain = all(not (t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"]) for t in parts["added_tokens"])
        if parts.get("normalizer") or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or not cut.get("use_regex", True) or not plain:
            raise ValueError("only byte-level tokenizers with the usual cut and plain added tokens are supported")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = sorted((t["content"] for t in parts["added_tokens"]), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, added))) if added else None
        self.frequent = frequent or {}
        self.cache: dict[str, int] = {}
        self.assigned: set[str] = set()

    def pre_tokens(self, text: str) -> tuple[list[str], int]:
        """The pre-tokens of a text, and how many added tokens stand between them."""
        if self.added is None or not self.added.search(text):
            return PRE_TOKEN.findall(text), 0
        pieces = self.added.split(text)
        return [token for piece in pieces for token in PRE_TOKEN.findall(piece)], len(pieces) - 1

    def lengths(self, tokens: list[str]) -> list[int]:
        return [len(found.ids) for found in self.tokenizer.encode_batch(tokens, add_special_tokens=False)]

    def unassigned(self, text: str) -> bool:
        """Whether the text has characters that libraries of different Unicode versions class differently."""
        if text.isascii():
            return False
        new = set(text) - self.assigned
        found = {char for char in new if category(char) == "Cn"}
        self.assigned |= new - found
        return bool(found)

    def count(self, text: str) -> int:
        if self.unassigned(text):
            return self.lengths([text])[0]
        tokens, total = self.pre_tokens(text)
        frequent, cache = self.frequent, self.cache
        missing = {token for token in tokens if token not in frequent and token not in cache}
        once = {}
        if missing:
            new = list(missing)
            once = dict(zip(new, self.lengths(new), strict=True))
            if len(cache) + len(once) > REMEMBERED:
                cache.clear()
                return total + sum([frequent.get(t) or once.get(t) or self.lengths([t])[0] for t in tokens])
            cache.update((token, n) for token, n in once.items() if len(token) <= LONGEST_KEPT)
        return total + sum([frequent.get(t) or cache.get(t) or once[t] for t in tokens])


_counters: dict[str, TokenCounter] = {}


def _worker_counter(key: str, definition: str, frequent: dict[str, int]) -> TokenCounter:
    """One counter, with its cache, for each job and worker process."""
    if key not in _counters:
        _counters.clear()
        _counters[key] = TokenCounter(definition, frequent)
    return _counters[key]


def frequent_pre_tokens(docs: DataFrame, definition: str, text_col: str = "text", entries: int = FREQUENT_ENTRIES) -> dict[str, int]:
    """Token lengths of the corpus's most frequent pre-tokens, at most ``entries`` of them."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = TokenCounter(definition), Counter()
        for batch in slices(batches):
            counts = Counter()
            for text in batch.column(0).to_pylist():
                counts.update(own.pre_tokens(text or "")[0])
            least = counts.total() / FREQUENT_SHARE
            seen.update({token: n for token, n in counts.items() if n >= least and n > 1 and len(token) <= LONGEST_KEPT})
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["token", "n"])

    found = only(docs, text_col).mapInArrow(report, "token string, n long").groupBy("token").agg(F.sum("n").alias("n"))
    top = [row.token for row in found.orderBy(F.desc("n"), "token").limit(entries).collect()]
    return dict(zip(top, TokenCounter(definition).lengths(top), strict=True)) if top else {}


def count_tokens(docs: DataFrame, tokenizer_file: str | Path, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens of every text: a row ``(id, n_bytes, n_tokens)`` for each input row.

    A null text counts like an empty one, with 0 bytes and 0 tokens. Rows with a null or
    repeated id are counted like all others, an empty table gives an empty result, and further
    columns of ``docs`` are left out. Strings of added tokens inside a text count as one token,
    the tokenizer's default. The file is read where the plan is made and sent to the workers.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    job = uuid.uuid4().hex
    shared = docs.sparkSession.sparkContext.broadcast((definition, frequent_pre_tokens(docs, definition, text_col)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _worker_counter(job, *shared.value)
        for batch in slices(batches):
            texts = [text or "" for text in batch.column(1).to_pylist()]
            sizes = pa.array([len(text.encode()) for text in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(map(own.count, texts), pa.int64())], [id_col, "n_bytes", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return only(docs, id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, n_bytes long, n_tokens long")
