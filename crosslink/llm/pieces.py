"""Exact encoding and decoding with a merge-type SentencePiece model.

The encoder does not replay all merges of a text. It walks from left to right and takes
the longest vocabulary piece at each position (all pieces are found in one pass of an
Aho-Corasick automaton). A piece may follow another only if merging the two pieces' joined
text again gives exactly these two; otherwise the next shorter piece is tried. A position
from which nothing fits is marked in a bit field and never tried again. The result equals
that of the full merge procedure.

Texts are cut where no piece of the vocabulary reaches across (before white space and around
line breaks), and each worker remembers the ids of units it has seen, up to a fixed number.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from crosslink.llm.batches import only, slices

SPACE = "▁"
REMEMBERED_UNITS = 600_000
LONGEST_REMEMBERED = 64
# Where texts may be cut: the first pattern that keeps every piece of the vocabulary whole is used.
UNITS = [
    re.compile(rf"{SPACE}*[^\W\d_²³¹]+|{SPACE}*(?:(?![^\W\d_²³¹])[^{SPACE}\n])+|{SPACE}+|\n+"),
    re.compile(rf"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+"),
    re.compile(rf"{SPACE}*[^{SPACE}]+|{SPACE}+"),
]
NORMAL, UNKNOWN, CONTROL, UNUSED, BYTE = 1, 2, 3, 5, 6


def _one_mark_per_byte(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("crosslink.one_mark_per_byte", _one_mark_per_byte)


class PieceCodec:
    """Encoder and decoder for the bytes of one model file.

    Supports merge-type models with byte fallback and without text normalization or
    user-defined pieces; other models are refused with a ValueError.
    """

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules, kinds = proto.normalizer_spec, {piece.type for piece in proto.pieces}
        if proto.trainer_spec.model_type != proto.trainer_spec.BPE or not proto.trainer_spec.byte_fallback:
            raise ValueError("only merge-type models with byte fallback are supported")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("models that normalize text are not supported")
        if not kinds <= {NORMAL, UNKNOWN, CONTROL, BYTE} or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models with user-defined, unused or suffix pieces are not supported")
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        self.byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        unknown = proto.trainer_spec.unk_surface.encode()
        self.surfaces = [
            {BYTE: lambda p: bytes([int(p[3:5], 16)]), CONTROL: lambda p: b"", UNKNOWN: lambda p: unknown}.get(
                p.type, lambda p: p.replace(SPACE, " ").encode()
            )(p.piece)
            for p in proto.pieces
        ]
        self.spaced = {i for p, i in self.ids.items() if p.startswith(SPACE)}
        self.silent = {i for i, p in enumerate(proto.pieces) if p.type == CONTROL}
        long = [piece for piece in self.ids if len(piece) > 1]
        if any(SPACE in piece.lstrip(SPACE) for piece in long):
            raise ValueError("pieces with white space inside are not supported")
        self.unit = next(cut for cut in UNITS if all(cut.findall(piece) == [piece] for piece in long))
        self.longest = ahocorasick.Automaton()
        self.shorter: dict[str, str | None] = {}
        whole = {piece for piece in long if self.merged(piece) == [piece]}  # others can't come out of merging
        for piece in whole:
            self.longest.add_word(piece, (len(piece) - 1, piece))
            self.shorter[piece] = next((piece[:n] for n in range(len(piece) - 1, 1, -1) if piece[:n] in whole), piece[0])
        self.longest.make_automaton()
        self.pairs: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """The plain merge procedure: join the best-scored neighbours, leftmost first, until none joins."""
        parts, never = list(text), float("-inf")
        scores = [self.scores.get(a + b, never) for a, b in pairwise(parts)]
        while scores and (best := max(scores)) > never:
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = self.scores.get(parts[at - 1] + parts[at], never)
            if at < len(scores):
                scores[at] = self.scores.get(parts[at] + parts[at + 1], never)
        return parts

    def fits(self, left: str, right: str) -> bool:
        """Whether ``right`` can follow ``left``: merging their joined text gives the two again."""
        found = self.pairs.get((left, right))
        if found is None:
            if len(self.pairs) >= REMEMBERED_UNITS:
                self.pairs.clear()
            found = self.pairs[left, right] = self.merged(left + right) == [left, right]
        return found

    def split(self, unit: str) -> list[str]:
        """The pieces of a unit, by longest matches with backtracking."""
        longest = {last - before: piece for last, (before, piece) in self.longest.iter(unit)}
        size, pairs, shorter = len(unit), self.pairs, self.shorter
        pieces: list[str] = []
        start, failed = 0, 0  # failed: a bit for each position from which nothing fits
        piece = longest.get(0) or unit[0]
        while start < size:
            end = start + len(piece)
            if not failed >> end & 1 and (not pieces or (pairs.get((pieces[-1], piece)) or self.fits(pieces[-1], piece))):
                pieces.append(piece)
                start = end
                piece = longest.get(end) or unit[end : end + 1]
                continue
            piece = shorter.get(piece)
            while piece is None:  # nothing fits here: shorten the piece before
                failed |= 1 << start
                piece = pieces.pop()
                start -= len(piece)
                piece = shorter.get(piece)
        return pieces

    def packed(self, unit: str) -> bytes:
        """The ids of a unit as 32-bit integers."""
        ids = array("i")
        for piece in [unit] if unit in self.shorter else self.split(unit):
            known = self.ids.get(piece)
            ids.extend([known] if known is not None else [self.byte_ids[b] for b in piece.encode()])
        out = ids.tobytes()
        if len(unit) <= LONGEST_REMEMBERED:
            if len(self.known) >= REMEMBERED_UNITS:
                self.known.clear()
            self.known[unit] = out
        return out

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text, without begin or end ids."""
        if not text:
            return np.empty(0, dtype=np.int32)
        known, packed = self.known.get, self.packed
        units = self.unit.findall(self.prefix + text.replace(" ", SPACE))
        return np.frombuffer(b"".join([known(unit) or packed(unit) for unit in units]), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids; bytes that form no character give U+FFFD each."""
        runs: list[list[int]] = [ids.tolist()]
        if not self.silent.isdisjoint(runs[0]):  # bytes on both sides of a control id form no character together
            runs = [list(run) for silent, run in groupby(runs[0], self.silent.__contains__) if not silent]
        texts = [b"".join(map(self.surfaces.__getitem__, run)).decode("utf-8", "crosslink.one_mark_per_byte") for run in runs]
        text = "".join(texts)
        return text[1:] if self.prefix and runs and runs[0] and runs[0][0] in self.spaced else text


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    """One codec for each model and worker process."""
    return PieceCodec(model)


def encode_texts(docs: DataFrame, model_file: str | Path, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text: a row ``(id, ids array<int>, decoded string)`` for each input row.

    ``decoded`` is the text that the ids give back. A null or empty text gives an empty list
    and an empty text. Rows with a null or repeated id are encoded like all others, an empty
    table gives an empty result, and further columns of ``docs`` are left out. The model file
    is read where the plan is made and sent to the workers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        for batch in slices(batches):
            found = [own.encode(text or "") for text in batch.column(1).to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(ids) for ids in found])]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, pa.array(map(own.decode, found), pa.string())], [id_col, "ids", "decoded"])

    kind = docs.schema[id_col].dataType.simpleString()
    return only(docs, id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, ids array<int>, decoded string")
