"""A second reader for JSON bodies that the VARIANT parser refuses.

Valid JSON may name a key twice in an object, and may be larger than a VARIANT can be. Such
bodies are rare, so they are read in Python: of a repeated key the last value counts, and a body
is handed back event by event, each small enough to be a VARIANT.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

KINDS = {list: "array", dict: "object", str: "string", bool: "boolean", type(None): "null"}


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


def _number(text: str) -> float | None:
    """A number with a fraction; one beyond a double's range has no value."""
    value = float(text)
    return value if math.isfinite(value) else None


def read(body: str | None) -> tuple[bool, object]:
    """Whether a text is valid JSON, and its value."""
    try:
        return True, json.loads(body or "", parse_constant=_no_constant, parse_float=_number)
    except (ValueError, RecursionError):
        return False, None


def events_of(value: object) -> list | None:
    """The events of a page of either venue."""
    events = value.get("events") if isinstance(value, dict) else value
    return events if isinstance(events, list) else None


def _shape(body: str | None) -> tuple:
    valid, value = read(body)
    if not valid:
        return None, 0, False, False, False, False
    keys = value if isinstance(value, dict) else {}
    return KINDS.get(type(value), "number"), len(events_of(value) or []), "error" in keys, "events" in keys, "cursor" in keys, keys.get("cursor") not in (None, "")


def _canonical(value: object) -> object:
    """The value with its numbers as digits and exponent, so that equal ones are written alike."""
    if isinstance(value, dict):
        return {key: _canonical(x) for key, x in value.items()}
    if isinstance(value, list):
        return [_canonical(x) for x in value]
    if isinstance(value, int | Decimal) and not isinstance(value, bool):
        sign, digits, exponent = Decimal(value).as_tuple()
        text = "".join(map(str, digits)).lstrip("0")
        kept = text.rstrip("0")
        return {"number": [sign, kept, exponent + len(text) - len(kept)] if kept else 0}
    return [value]  # apart from any number


@F.pandas_udf(StringType())
def canonical_json(bodies: pd.Series) -> pd.Series:
    """Equal texts for equal JSON: key order and spacing don't matter and numbers count by value; null if invalid."""

    def one(body: str | None) -> str | None:
        try:
            value = json.loads(body or "", parse_constant=_no_constant, parse_float=Decimal)
            return json.dumps(_canonical(value), sort_keys=True)
        except (ValueError, RecursionError):
            return None

    return bodies.map(one)


def shapes(pages: DataFrame, keep: list[str], names: list[str]) -> DataFrame:
    """The ``keep`` columns of each page and what its body looks like, under ``names``.

    These are kind of the document (null if it isn't valid JSON), number of events, whether it has
    the keys error, events and cursor, and whether the cursor leads to a further page.
    """
    kinds = ["string", "int", "boolean", "boolean", "boolean", "boolean"]
    arrow = [pa.string(), pa.int32(), *[pa.bool_()] * 4]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):  # bodies can be very large
                one = batch.slice(i, 1)
                found = _shape(one.column(len(keep))[0].as_py())
                yield pa.RecordBatch.from_arrays([*one.columns[: len(keep)], *[pa.array([x], kind) for x, kind in zip(found, arrow, strict=True)]], [*keep, *names])

    kept = [f"`{name}` {pages.schema[name].dataType.simpleString()}" for name in keep]
    return pages.select(*keep, "body").mapInArrow(run, ", ".join([*kept, *[f"{name} {kind}" for name, kind in zip(names, kinds, strict=True)]]))


def elements(pages: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns, ``event_pos`` and ``event`` (JSON text) for each event of each page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                events = events_of(read(batch.column(len(keep))[i].as_py())[1]) or []
                for start in range(0, len(events), 256):
                    part = [json.dumps(event) for event in events[start : start + 256]]
                    same = [column.take(pa.array([i] * len(part))) for column in batch.columns[: len(keep)]]
                    yield pa.RecordBatch.from_arrays([*same, pa.array(range(start, start + len(part)), pa.int32()), pa.array(part)], [*keep, "event_pos", "event"])

    kept = [f"`{name}` {pages.schema[name].dataType.simpleString()}" for name in keep]
    return pages.select(*keep, "body").mapInArrow(run, ", ".join([*kept, "event_pos int", "event string"]))
