"""Exact top-1 cosine similarity join between two vector tables.

For every query vector the join returns the candidate with the highest cosine
``dot(a, b) / (|a| |b|)`` (0 when either norm is 0) and that score. Equal scores go to
the candidate first in a caller-given tie order. Two physical strategies share one
NumPy kernel and return identical results:

* **broadcast** - when the candidate matrix fits a byte budget (checked with a count
  before anything is collected), it is broadcast once and every Arrow batch of queries
  is scored where it lies; the query side is never shuffled.
* **blocked** - otherwise both sides are hashed into blocks, each query block meets each
  candidate block in one ``cogroup`` task, and the per-block winners are reduced with a
  grouped ``min_by``. Task memory is bounded by the block sizes, not by the data.

Every pair is screened with a matrix product in single precision, one small tile after the
other. Pairs that may be a query's best within its rounding error are then re-scored in double
precision with a fixed summation order, so identical candidate vectors always get bit-identical
scores and ties are decided by the tie order, never by rounding noise.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default budget for a broadcast candidate matrix (float64 values); it passes through the driver.
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
# Most bytes of vectors on each side of one blocked task.
DEFAULT_BLOCK_BYTES = 128 * 1024 * 1024
# Blocked tasks for each core, so that all cores end at about the same time.
TASKS_PER_CORE = 4
# With fewer candidates, scoring costs less than dealing the queries out anew.
FEW_CANDIDATES = 10_000
# Queries and candidates of one tile of screened scores, which fits a processor's cache.
TILE = 512, 4096
# Bytes of vectors that are re-scored at a time.
_PAIR_BYTES = 64 * 1024 * 1024


def _matrix(values: pa.Array, n: int, dtype: type | None = np.float64) -> np.ndarray:
    """A list<float|double> Arrow column of equal-length, non-null rows as an (n, d) matrix; without ``dtype`` as stored."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if n == 0:
        return np.zeros((0, 0))
    flat = values.flatten().to_numpy(zero_copy_only=False)
    return flat.astype(dtype or flat.dtype, copy=False).reshape(n, -1)


def _row_dots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row-wise dot products in double precision with one fixed summation order per row."""
    return np.einsum("ij,ij->i", a.astype(np.float64, copy=False), b.astype(np.float64, copy=False))


def _first_copies(matrix: np.ndarray, copies: int) -> np.ndarray:
    """Positions of the first ``copies`` rows of each distinct vector, in order."""
    rows = np.ascontiguousarray(matrix + 0.0).view(np.dtype((np.void, matrix.shape[1] * matrix.itemsize))).ravel()
    rest, kept = np.arange(len(rows)), []
    for _ in range(copies):
        first = np.unique(rows[rest], return_index=True)[1]
        kept.append(rest[first])
        rest = np.delete(rest, first)
    return np.sort(np.concatenate(kept))


def _pair_dots(a: np.ndarray, rows: np.ndarray, b: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Dot products of chosen pairs, a bounded number at a time."""
    step = max(1, _PAIR_BYTES // (16 * max(1, a.shape[1])))
    parts = [_row_dots(a[rows[i : i + step]], b[columns[i : i + step]]) for i in range(0, len(rows), step)]
    return np.concatenate(parts) if parts else np.zeros(0)


def _norms(matrix: np.ndarray) -> np.ndarray:
    everyone = np.arange(len(matrix))
    return np.sqrt(_pair_dots(matrix, everyone, matrix, everyone))


def _units(matrix: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """The rows at length 1 in single precision; rows without length stay 0."""
    found = np.empty(matrix.shape, dtype=np.float32)
    for i in range(0, len(matrix), TILE[1]):
        part = slice(i, i + TILE[1])
        found[part] = matrix[part] / np.where(norms[part] > 0, norms[part], 1.0)[:, None]
    return found


class _Candidates:
    """Candidate side of the kernel, sorted into tie order once.

    Of equal vectors only the first in tie order can win, and the second for a query that may
    not choose its own key; further copies are left out.
    """

    def __init__(self, keys: np.ndarray, matrix: np.ndarray, ties: pd.DataFrame, copies: int = 1):
        order = np.lexsort([ties[c].to_numpy() for c in reversed(ties.columns)]) if len(ties.columns) else np.arange(len(keys))
        if len(keys) and matrix.size:
            order = order[_first_copies(matrix[order], copies)]
        self.keys = keys[order]
        self.matrix = np.ascontiguousarray(matrix[order]) if len(keys) else matrix
        self.ties = ties.iloc[order].reset_index(drop=True)
        self.norms = _norms(self.matrix)
        self.units = _units(self.matrix, self.norms)
        self.index = pd.Index(self.keys)


def _best(qkeys: np.ndarray, q: np.ndarray, cand: _Candidates, exclude_same_key: bool):
    """Per query: (candidate position, exact score); position -1 when no candidate qualifies."""
    n, m = len(qkeys), len(cand.keys)
    best_pos = np.full(n, -1, dtype=np.int64)
    best_score = np.full(n, -np.inf)
    if n == 0 or m == 0:
        return best_pos, np.zeros(n)
    # Keys are unique on the candidate side when self pairs are excluded.
    own = cand.index.get_indexer(qkeys) if exclude_same_key else np.full(n, -1)
    qnorm = _norms(q)
    # A query without length scores 0 with every candidate, so the first one wins.
    zero = np.flatnonzero(qnorm == 0)
    first = np.where(own[zero] == 0, 1, 0)
    best_pos[zero] = np.where(first < m, first, -1)

    error = (q.shape[1] + 8) * 2.0**-23  # more than a screened score is off
    live = np.flatnonzero(qnorm > 0)
    room = np.empty(TILE[0] * TILE[1], dtype=np.float32)
    for i in range(0, len(live), TILE[0]):
        rows = live[i : i + TILE[0]]
        units = _units(q[rows], qnorm[rows])
        for start in range(0, m, TILE[1]):
            part = cand.units[start : start + TILE[1]]
            screened = np.matmul(units, part.T, out=room[: len(rows) * len(part)].reshape(len(rows), len(part)))
            if exclude_same_key:
                hit = np.flatnonzero((own[rows] >= start) & (own[rows] < start + len(part)))
                screened[hit, own[rows[hit]] - start] = -np.inf
            top = screened.max(axis=1)
            some = np.flatnonzero((top >= best_score[rows] - error) & (top > -np.inf))
            if len(some) == 0:
                continue
            least = np.maximum(best_score[rows[some]] - error, top[some] - 2 * error).astype(np.float32)
            near_r, near_c = np.nonzero(screened[some] >= least[:, None])
            qi, ci = rows[some[near_r]], near_c + start
            denom = qnorm[qi] * cand.norms[ci]
            exact = np.where(denom > 0, _pair_dots(q, qi, cand.matrix, ci) / np.where(denom > 0, denom, 1.0), 0.0) + 0.0
            # Highest exact score first, then earliest candidate position (tie order).
            pick = np.lexsort((ci, -exact, qi))
            chosen = pick[np.append(True, qi[pick][1:] != qi[pick][:-1])]
            chosen = chosen[exact[chosen] > best_score[qi[chosen]]]
            best_pos[qi[chosen]], best_score[qi[chosen]] = ci[chosen], exact[chosen]
    return best_pos, np.where(np.isfinite(best_score), best_score, 0.0)


def _result_table(qkeys, cand: _Candidates, pos, score, tie_names, with_ties: bool) -> pa.Table:
    keep = pos >= 0
    cols = {
        "qkey": pa.array(qkeys[keep], type=pa.string()),
        "winner": pa.array(cand.keys[pos[keep]], type=pa.string()),
        "score": pa.array(score[keep], type=pa.float64()),
    }
    if with_ties:
        for name in tie_names:
            cols[name] = pa.array(cand.ties[name].to_numpy()[pos[keep]]) if keep.any() else pa.array([], type=pa.from_numpy_dtype(cand.ties[name].dtype) if cand.ties[name].dtype != object else pa.string())
    return pa.table(cols)


def _prepare(df: DataFrame, key: str, vec: str, ties: Sequence[Column] = ()) -> DataFrame:
    return df.select(F.col(key).cast("string").alias("_key"), F.col(vec).alias("_vec"), *ties).where(
        F.col("_key").isNotNull() & F.col("_vec").isNotNull()
    )


def nearest(
    queries: DataFrame,
    candidates: DataFrame,
    *,
    query_key: str,
    candidate_key: str,
    query_vector: str = "v",
    candidate_vector: str = "v",
    tie_order: Sequence[Column] = (),
    exclude_same_key: bool = False,
    strategy: str = "auto",
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    block_rows: int | None = None,
) -> DataFrame:
    """Exact top-1 cosine join: one row (query_key, winner, score) per query with a candidate.

    ``queries`` must hold each key once. ``candidates`` may repeat a key with different
    vectors; the best of them counts. ``tie_order`` lists non-null candidate columns
    (aliased ``_t0``, ``_t1``, ...) whose ascending order decides equal scores.
    ``exclude_same_key`` skips pairs whose keys are equal (self-similarity).
    ``strategy`` is 'broadcast', 'blocked' or 'auto' (broadcast when the candidate matrix
    fits ``broadcast_bytes``). ``block_rows`` bounds the rows on each side of a blocked task; by
    default there are a few tasks for each core, or more if a side would exceed 128 MB of vectors.
    """
    spark = queries.sparkSession
    tie_cols = list(tie_order)
    q = _prepare(queries, query_key, query_vector)
    c = _prepare(candidates, candidate_key, candidate_vector, tie_cols)
    tie_names = [name for name in c.columns if name not in ("_key", "_vec")]
    out_schema = f"{query_key} string, winner string, score double"

    stats = c.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("_vec")).alias("d")).first()
    n_cand, dim = stats["n"], stats["d"] or 0
    if strategy == "auto":
        strategy = "broadcast" if n_cand * max(dim, 1) * 8 <= broadcast_bytes else "blocked"
    if strategy == "broadcast":
        return _nearest_broadcast(spark, q, c, tie_names, exclude_same_key, broadcast_bytes, query_key, out_schema, n_cand, dim)
    if strategy == "blocked":
        return _nearest_blocked(q, c, tie_names, exclude_same_key, block_rows, query_key, n_cand, dim)
    raise ValueError(f"unknown strategy {strategy!r}")


def _nearest_broadcast(spark, q, c, tie_names, exclude_same_key, budget, query_key, out_schema, n_cand, dim) -> DataFrame:
    if n_cand * max(dim, 1) * 8 > budget:
        raise ValueError(f"candidate matrix of {n_cand} x {dim} exceeds the broadcast budget of {budget} bytes")
    table = c.toArrow()
    keys = np.asarray(table.column("_key").to_pylist(), dtype=object)
    matrix = _matrix(table.column("_vec"), table.num_rows, None)
    ties = pd.DataFrame({name: table.column(name).to_numpy(zero_copy_only=False) for name in tie_names})
    cand = _Candidates(keys, matrix, ties, 2 if exclude_same_key else 1)
    shared = spark.sparkContext.broadcast(cand)

    def score_batches(batches):
        cand = shared.value
        for batch in batches:
            qkeys = np.asarray(batch.column(0).to_pylist(), dtype=object)
            qm = _matrix(batch.column(1), batch.num_rows, None)
            pos, score = _best(qkeys, qm, cand, exclude_same_key)
            yield from _result_table(qkeys, cand, pos, score, tie_names, False).rename_columns([query_key, "winner", "score"]).to_batches()

    if n_cand > FEW_CANDIDATES:  # small query tables lie in one or two partitions
        q = q.repartition(TASKS_PER_CORE * spark.sparkContext.defaultParallelism, "_key")
    return q.mapInArrow(score_batches, out_schema)


def _block_rows(n_queries: int, n_cand: int, row_bytes: int, tasks: int) -> int:
    """Rows on each side of a task. Sides of equal size are copied least for a given number of tasks."""
    return min(max(1, DEFAULT_BLOCK_BYTES // row_bytes), max(1024, math.ceil(math.sqrt(n_queries * n_cand / tasks))))


def _nearest_blocked(q, c, tie_names, exclude_same_key, block_rows, query_key, n_cand, dim) -> DataFrame:
    n_queries = q.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    if block_rows is None:
        row_bytes = max(dim, 1) * max(4 if "float" in dict(side.dtypes)["_vec"] else 8 for side in (q, c))
        block_rows = _block_rows(n_queries, n_cand, row_bytes, TASKS_PER_CORE * q.sparkSession.sparkContext.defaultParallelism)
    a_blocks = max(1, math.ceil(n_queries / block_rows))
    b_blocks = max(1, math.ceil(n_cand / block_rows))
    q_rep = q.select(
        "_key", "_vec",
        F.pmod(F.xxhash64("_key"), F.lit(a_blocks)).alias("_qa"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(b_blocks - 1).cast("long"))).alias("_cb"),
    )
    c_rep = c.select(
        "_key", "_vec", *tie_names,
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(a_blocks - 1).cast("long"))).alias("_qa"),
        F.pmod(F.xxhash64("_key", "_vec"), F.lit(b_blocks)).alias("_cb"),
    )
    tie_schema = c.select(*tie_names).schema
    partial_schema = "qkey string, winner string, score double" + "".join(
        f", {f.name} {f.dataType.simpleString()}" for f in tie_schema.fields
    )

    def score_block(left: pa.Table, right: pa.Table) -> pa.Table:
        qkeys = np.asarray(left.column("_key").to_pylist(), dtype=object)
        qm = _matrix(left.column("_vec"), left.num_rows, None)
        ckeys = np.asarray(right.column("_key").to_pylist(), dtype=object)
        cm = _matrix(right.column("_vec"), right.num_rows, None)
        ties = pd.DataFrame({name: right.column(name).to_numpy(zero_copy_only=False) for name in tie_names})
        cand = _Candidates(ckeys, cm, ties, 2 if exclude_same_key else 1)
        pos, score = _best(qkeys, qm, cand, exclude_same_key)
        out = _result_table(qkeys, cand, pos, score, tie_names, True)
        return out.cast(pa.schema([("qkey", pa.string()), ("winner", pa.string()), ("score", pa.float64())] + [(f.name, _arrow_type(f.dataType)) for f in tie_schema.fields]))

    # A few large tasks: with more partitions than these, two of them seldom meet in one.
    q_rep, c_rep = (side.repartition(4 * a_blocks * b_blocks, "_qa", "_cb") for side in (q_rep, c_rep))
    partial = q_rep.groupBy("_qa", "_cb").cogroup(c_rep.groupBy("_qa", "_cb")).applyInArrow(score_block, partial_schema)
    order = F.struct((-F.col("score")).alias("s"), *[F.col(t) for t in tie_names])
    best = partial.groupBy("qkey").agg(F.min_by(F.struct("winner", "score"), order).alias("_b"))
    return best.select(F.col("qkey").alias(query_key), F.col("_b.winner").alias("winner"), F.col("_b.score").alias("score"))


def _arrow_type(dt) -> pa.DataType:
    name = dt.simpleString()
    return {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string(), "double": pa.float64()}[name]


def cosine(a: Column | str, b: Column | str) -> Column:
    """Cosine of two array columns in double, 0 when either norm is 0 (for paired rows)."""
    x = F.col(a) if isinstance(a, str) else a
    y = F.col(b) if isinstance(b, str) else b
    dot = F.aggregate(F.zip_with(x, y, lambda u, v: u.cast("double") * v.cast("double")), F.lit(0.0), lambda acc, t: acc + t)
    nx = F.sqrt(F.aggregate(F.transform(x, lambda u: u.cast("double") * u.cast("double")), F.lit(0.0), lambda acc, t: acc + t))
    ny = F.sqrt(F.aggregate(F.transform(y, lambda u: u.cast("double") * u.cast("double")), F.lit(0.0), lambda acc, t: acc + t))
    return F.when((nx == 0) | (ny == 0), F.lit(0.0)).otherwise(dot / (nx * ny))
