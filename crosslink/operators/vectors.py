"""Vector quality checks and the choice of one usable vector per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MODEL = "text-encoder-v2"
DEFAULT_DIM = 64

CHECK_FAILURES = ("other_model", "null", "wrong_length", "non_finite")


def _check(model: str, dim: int) -> Column:
    v = F.col("v")
    bad_element = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return (
        F.when(F.col("model") != F.lit(model), F.lit("other_model"))
        .when(v.isNull(), F.lit("null"))
        .when(F.size(v) != dim, F.lit("wrong_length"))
        .when(bad_element, F.lit("non_finite"))
    )


def audit_vectors(rows: DataFrame, side: str, key: str, model: str = DEFAULT_MODEL, dim: int = DEFAULT_DIM) -> DataFrame:
    """Give every stored vector row a verdict.

    Output columns: side, item_key, model, encoded_at, v, verdict. Among the rows of a key
    that pass the checks, the newest ``encoded_at`` wins, then the smallest vector in
    element-wise order; copies of the winning row are also 'ok', the rest 'superseded'.
    The winner is found with a grouped aggregate (combined map-side) and joined back, so a
    key with a third of all rows never lands in one task as a whole.
    """
    checked = rows.select(
        F.lit(side).alias("side"), F.col(key).alias("item_key"), "model", "encoded_at", "v"
    ).withColumn("_fail", _check(model, dim))
    best = (
        checked.where(F.col("_fail").isNull())
        .groupBy("side", "item_key")
        .agg(F.min(F.struct((-F.unix_micros("encoded_at")).alias("neg_at"), F.col("v").alias("bv"))).alias("_b"))
        .select("side", "item_key", (-F.col("_b.neg_at")).alias("_best_at"), F.col("_b.bv").alias("_best_v"))
    )
    joined = checked.join(best, ["side", "item_key"], "left")
    is_best = (F.unix_micros("encoded_at") == F.col("_best_at")) & (F.col("v") == F.col("_best_v"))
    verdict = F.coalesce(F.col("_fail"), F.when(is_best, F.lit("ok")).otherwise(F.lit("superseded")))
    return joined.select("side", "item_key", "model", "encoded_at", "v", verdict.alias("verdict"))


def usable_vectors(rows: DataFrame, key: str, model: str = DEFAULT_MODEL, dim: int = DEFAULT_DIM) -> DataFrame:
    """One row per key with its usable vector: (key, encoded_at, model, v).

    The same choice as :func:`audit_vectors` makes, computed as a single aggregate.
    """
    checked = rows.select(F.col(key).alias("_k"), "model", "encoded_at", "v").where(_check(model, dim).isNull())
    best = checked.groupBy("_k").agg(
        F.min(F.struct((-F.unix_micros("encoded_at")).alias("neg_at"), F.col("v").alias("bv"), F.col("encoded_at").alias("at"), F.col("model").alias("m"))).alias("_b")
    )
    return best.select(F.col("_k").alias(key), F.col("_b.at").alias("encoded_at"), F.col("_b.m").alias("model"), F.col("_b.bv").alias("v"))
