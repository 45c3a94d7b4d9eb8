"""Reports over the winners table: confidence bands, quantiles, load, coverage and groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosslink.functions.order import feed_order_columns
from crosslink.functions.text import normalized_title
from crosslink.functions.time import parse_loose_instant, utc_date
from crosslink.operators.graph import connected_components
from crosslink.operators.similarity import cosine, nearest
from crosslink.operators.vectors import audit_vectors

QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def score_bands(winners: DataFrame) -> DataFrame:
    """Winner scores in tenth-wide bands with share and cumulative share from the top band."""
    band = F.floor(F.col("score") * 10) / 10
    band = F.when(F.col("score") >= 1, F.lit(0.9)).when(F.col("score") <= -1, F.lit(-1.0)).otherwise(band)
    counts = winners.select(band.cast("double").alias("band_low")).groupBy("band_low").agg(F.count(F.lit(1)).alias("markets"))
    # At most 20 band rows remain, so an unpartitioned window here is cheap.
    total = F.sum("markets").over(Window.partitionBy(F.lit(1)))
    from_top = F.sum("markets").over(Window.orderBy(F.col("band_low").desc()).rowsBetween(Window.unboundedPreceding, 0))
    return counts.select(
        "band_low", "markets", (F.col("markets") / total).alias("share"), (from_top / total).alias("cum_share")
    )


def score_quantiles(winners: DataFrame, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate winner-score quantiles (Greenwald-Khanna sketch, rank error ~ n / accuracy)."""
    summary = winners.agg(
        F.percentile_approx("score", F.array(*[F.lit(q) for q in quantiles]), accuracy).alias("values"),
        F.count(F.lit(1)).alias("n"),
    )
    zipped = summary.where(F.col("n") > 0).select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in quantiles]).alias("q"), F.col("values").alias("score_at"))).alias("z"), "n"
    )
    return zipped.select(F.col("z.q").alias("q"), F.col("z.score_at").alias("score_at"), "n")


def winner_load(winners: DataFrame) -> DataFrame:
    return winners.groupBy("winner_id").agg(
        F.count(F.lit(1)).alias("n_queries"), F.max("score").alias("best_score"), F.min("score").alias("worst_score")
    )


def unmatched_events(candidates: DataFrame, winners: DataFrame, ranks: DataFrame) -> DataFrame:
    chosen = winners.select(F.col("winner_id").alias("id")).distinct()
    return candidates.select("id").join(chosen, "id", "left_anti").join(ranks, "id").select("id", "feed_rank")


def series_coverage(active_with_series: DataFrame, winners: DataFrame) -> DataFrame:
    pairs = active_with_series.select("series_ticker", F.col("event_ticker2").alias("ticker")).distinct()
    linked = pairs.join(winners.select("ticker", "winner_id"), "ticker", "left")
    return linked.groupBy("series_ticker").agg(
        F.count(F.lit(1)).alias("n_markets"),
        F.count("winner_id").alias("n_linked"),
        F.count_distinct("winner_id").alias("n_winners"),
    )


def mutual_best(queries: DataFrame, candidates: DataFrame, winners: DataFrame, **options) -> DataFrame:
    """Pairs that are each other's best match; an id's best query is tie-broken by smallest ticker."""
    reverse = nearest(
        candidates, queries, query_key="id", candidate_key="ticker",
        tie_order=[F.col("ticker").alias("_t0")], **options,
    ).select(F.col("id").alias("winner_id"), F.col("winner").alias("ticker"))
    return winners.join(reverse, ["ticker", "winner_id"]).select("ticker", "winner_id", "score")


def self_nearest(candidates: DataFrame, **options) -> DataFrame:
    found = nearest(
        candidates, candidates, query_key="id", candidate_key="id",
        tie_order=feed_order_columns("id"), exclude_same_key=True, **options,
    )
    return found.select("id", F.col("winner").alias("neighbor_id"), "score")


def date_gap(by_id: DataFrame) -> DataFrame:
    exp = utc_date("kalshi_expiration_time")
    end = utc_date(parse_loose_instant("poly_endDate"))
    return by_id.select(
        "event_ticker2", "winner_id", "score",
        exp.alias("expiration_date"), end.alias("end_date"),
        F.datediff(end, exp).alias("gap_days"),
    )


def missing_vectors(open_ids: DataFrame, tickers: DataFrame, listing_vectors: DataFrame, market_vectors: DataFrame) -> DataFrame:
    """Keys without a usable vector, with 'absent' (no row at all) or 'unusable'."""
    def side(keys: DataFrame, rows: DataFrame, key: str, name: str) -> DataFrame:
        audit = audit_vectors(rows, name, key)
        ok = audit.where(F.col("verdict") == "ok").select("item_key").distinct()
        seen = rows.select(F.col(key).alias("item_key")).distinct().withColumn("_seen", F.lit(True))
        lacking = keys.join(ok, "item_key", "left_anti").join(seen, "item_key", "left")
        return lacking.select(
            F.lit(name).alias("side"), "item_key",
            F.when(F.col("_seen").isNull(), F.lit("absent")).otherwise(F.lit("unusable")).alias("reason"),
        )

    return side(open_ids, listing_vectors, "id", "listing").unionByName(side(tickers, market_vectors, "ticker", "market"))


def reencode_drift(audit: DataFrame) -> DataFrame:
    """Cosine between each key's usable vector and its latest earlier valid encoding."""
    ok = audit.where(F.col("verdict") == "ok").groupBy("side", "item_key").agg(
        F.min(F.struct(F.col("encoded_at").alias("at"), F.col("v").alias("v"))).alias("_ok")
    ).select("side", "item_key", F.col("_ok.at").alias("current_at"), F.col("_ok.v").alias("cur_v"))
    older = audit.where(F.col("verdict") == "superseded").join(ok, ["side", "item_key"]).where(F.col("encoded_at") < F.col("current_at"))
    prev = older.groupBy("side", "item_key").agg(
        F.min(F.struct((-F.unix_micros("encoded_at")).alias("neg"), F.col("v").alias("v"), F.col("encoded_at").alias("at"))).alias("_p")
    ).select("side", "item_key", F.col("_p.at").alias("previous_at"), F.col("_p.v").alias("prev_v"))
    return ok.join(prev, ["side", "item_key"]).select(
        "side", "item_key", "current_at", "previous_at", cosine("cur_v", "prev_v").alias("cosine")
    )


def title_links(active: DataFrame, opened: DataFrame, listing_ok: DataFrame, market_ok: DataFrame, winners: DataFrame) -> DataFrame:
    """Pairs whose titles agree after normalization, with their cosine and whether it is the winner.

    Normalization (a vectorized pandas UDF) runs once per distinct title, not per row.
    """
    titles = active.select("title").unionByName(opened.select("title")).where(F.col("title").isNotNull()).distinct()
    norm = titles.select("title", normalized_title("title").alias("norm_title")).where(F.col("norm_title") != "")
    board = active.select("event_ticker2", "title").distinct().join(norm, "title").select("event_ticker2", "norm_title").distinct()
    listing = opened.select("id", "title").distinct().join(norm, "title").select("id", "norm_title").distinct()
    pairs = board.join(listing, "norm_title")
    mv = market_ok.select(F.col("ticker").alias("event_ticker2"), F.col("v").alias("mv"))
    lv = listing_ok.select("id", F.col("v").alias("lv"))
    scored = pairs.join(mv, "event_ticker2", "left").join(lv, "id", "left")
    score = F.when(F.col("mv").isNotNull() & F.col("lv").isNotNull(), cosine("mv", "lv"))
    win = winners.select(F.col("ticker").alias("event_ticker2"), F.col("winner_id").alias("id"), F.lit(True).alias("_w"))
    return scored.join(win, ["event_ticker2", "id"], "left").select(
        "event_ticker2", "id", "norm_title", score.alias("score"), F.coalesce("_w", F.lit(False)).alias("is_winner")
    )


def event_groups(winners: DataFrame, candidates: DataFrame, opened: DataFrame) -> DataFrame:
    """Connected clusters of markets and events through winner links and shared titles.

    Events sharing a title are joined to that title's smallest node (a star), never as all
    pairs, and components are found by joins that hang each on its smallest node.
    """
    qnodes = winners.select(F.concat(F.lit("B:"), "ticker").alias("node"))
    cnodes = candidates.select(F.concat(F.lit("L:"), "id").alias("node"))
    nodes = qnodes.unionByName(cnodes).distinct()
    win_edges = winners.select(F.concat(F.lit("B:"), "ticker").alias("src"), F.concat(F.lit("L:"), "winner_id").alias("dst"))
    titled = candidates.select("id").join(opened.select("id", "title").where(F.col("title").isNotNull()), "id").select(
        F.concat(F.lit("L:"), "id").alias("node"), "title"
    ).distinct()
    hubs = titled.groupBy("title").agg(F.min("node").alias("hub"))
    title_edges = titled.join(hubs, "title").where(F.col("node") != F.col("hub")).select(F.col("node").alias("src"), F.col("hub").alias("dst"))
    labels = connected_components(nodes, win_edges.unionByName(title_edges))
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select("node", "group_id", "group_size")
