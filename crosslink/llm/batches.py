"""Small helpers for functions that work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

ROWS_AT_ONCE = 512


def slices(batches: Iterable[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces of a few hundred rows, so that results are sent on early."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def only(docs: DataFrame, *names: str) -> DataFrame:
    """The named columns alone; other columns of the input never meet those an operator makes."""
    return docs.select(*[docs[name] for name in names])
