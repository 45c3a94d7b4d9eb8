"""The corpus operators applied to a folder of tables: one function per job, ``(spark, base)`` to a DataFrame."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosslink.llm import decontamination, importance, language, licenses, pieces, quality, quotations, secrets, shingle_sets, simhash, token_counts, toxicity
from crosslink.tables import load

TOKEN_LIMIT = 1024


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """A vocabulary file in ``folder``, or in the one that ``TOKENIZER_DIR`` names."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def piece_digests(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document with the 32k piece model and digest the ids and the text they decode to."""
    found = pieces.encode_texts(load(spark, base, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizers))
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Count every document's tokens under the 50k byte-level tokenizer and mark those over the limit."""
    found = token_counts.count_tokens(load(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers))
    return found.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Group near copies among all documents by fingerprints at most two bits apart."""
    found = simhash.near_duplicates(load(spark, base, "documents"), words=3, distance=2)
    return found.select("doc_id", simhash.as_hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


def similar_document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Group all documents that have at least 80 hundredths of their five-word shingles in common."""
    return shingle_sets.similar_documents(load(spark, base, "documents"), words=5, percent=80)


def quality_verdicts(spark: SparkSession, base: str, policy: str = "prose-1") -> DataFrame:
    """Measure every document once and judge it by the base rules and by the current policy."""
    ledger = quality.quality_ledger(load(spark, base, "documents"))
    base_failed = ~quality.passes(F.col("failed"), "base-1")
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & quality.passes(F.col("failed"), policy)).alias("kept"),
        "failed",
    )


def quality_ablation(spark: SparkSession, base: str, policy: str = "prose-1") -> DataFrame:
    """What each rule of a policy rejects among all documents, and what it alone rejects."""
    return quality.ablation(quality.quality_ledger(load(spark, base, "documents")), policy)


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Find credentials in every document; documents count as repositories and sources as their owners."""
    found = secrets.scan_secrets(load(spark, base, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in secrets.ALWAYS],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*secrets.ALWAYS))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["verdict"] == "live")).cast("long").alias("n_live"),
    )


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """Find the license notices that documents carry."""
    return licenses.find_licenses(load(spark, base, "documents"), licenses.default_notices(spark))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Find passages of the benchmark in documents."""
    return decontamination.find_leaks(load(spark, base, "documents"), load(spark, base, "benchmark"))


def _fold(folds: int) -> Column:
    """A document's fold, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Name every document's language; one fold in four is held out from learning."""
    docs = load(spark, base, "documents")
    profiles = language.fit_profiles(docs.where(_fold(4) != 2))
    found = language.predict_languages(docs, profiles)
    return found.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Score every document's toxicity; one fold in five is held out from learning."""
    docs, labels = load(spark, base, "documents"), load(spark, base, "labels")
    model = toxicity.fit_toxicity(docs.where(_fold(5) != 0), labels.where(_fold(5) != 0))
    found = toxicity.score_toxicity(docs, model)
    return found.select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_like_documents(spark: SparkSession, base: str) -> DataFrame:
    """Draw a tenth of the documents with 20 words or more, those like the benchmark's texts with a higher chance."""
    return importance.resample(load(spark, base, "documents"), load(spark, base, "benchmark")).drop("n_words")


def reply_order(messages: DataFrame) -> DataFrame:
    """Put conversations in reply order by what their messages quote."""
    return quotations.in_reply_order(quotations.link_replies(messages))
