"""Preparing a corpus for training: five stages from raw documents to token ids.

Each stage takes the documents that the one before kept, and its decisions take effect in what
it returns. ``run`` writes each stage's result and goes on from there. With an ``out`` folder a run
that was stopped goes on after its last finished stage.

Stages number the rows for themselves: rows that share an id, or have none, are documents of their
own, and documents can have columns of any name. Only row numbers are shuffled, not texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosslink.llm import decontamination, pieces, quality, secrets, simhash
from crosslink.llm.jobs import tokenizer_file
from crosslink.session import durable, scratch_dir
from crosslink.tables import load

SHORT_LIST = 5_000_000  # row numbers that are sent to all executors; longer lists are joined by a shuffle


def _numbered(docs: DataFrame) -> DataFrame:
    """``(number, row)``: the documents as one column, apart from any that a stage adds."""
    return docs.select(F.monotonically_increasing_id().alias("number"), F.struct(*[docs[name] for name in docs.columns]).alias("row"))


def _without(rows: DataFrame, numbers: DataFrame) -> DataFrame:
    """The documents whose row number isn't listed."""
    listed = durable(numbers)
    listed = F.broadcast(listed) if listed.count() <= SHORT_LIST else listed
    return rows.join(listed, "number", "left_anti").select("row.*")


def keep_good_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that fail a rule of the current quality policy, those without text included."""
    judged = quality.measured(docs)
    return judged.where(quality.passes(F.col("ledger.failed"), "prose-1")).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Of each group of near copies keep the first document."""
    rows = _numbered(docs)
    groups = simhash.near_duplicates(rows.select("number", "row.text"), id_col="number", words=3, distance=2)
    return _without(rows, groups.where("number != component_id").select("number"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    rows = _numbered(docs)
    leaks = decontamination.find_leaks(rows.select("number", "row.text"), load(spark, base, "benchmark"), id_col="number")
    return _without(rows, leaks.select("number").distinct())


def redact_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace credentials in texts by a note; texts without any pass unchanged."""
    suspect = secrets.may_have_secrets(docs["text"])
    rows = _numbered(docs.where(suspect))
    found = secrets.scan_secrets(rows.select("number", "row.text", "row.doc_id", "row.source"), id_col="number")
    text = secrets.redact(F.col("row.text"), F.col("spans"))
    changed = rows.join(found, "number").withColumn("text", text).select("row", "text", F.length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars"))
    return docs.where(~suspect).union(changed.select(*[F.col(name if name in ("text", "n_chars") else f"row.`{name}`") for name in docs.columns]))


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Encode the remaining texts: a row ``(doc_id, n_tokens, ids)`` for each."""
    found = pieces.encode_texts(docs, tokenizer_file("piece_bpe_32k.model"))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("piece encoding", encode),
]


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """A table that was written to its end, or nothing."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    whole = folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(spark._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"))
    return spark.read.parquet(path) if whole else None


def _remove(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def run(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Apply all stages to the documents below ``base``; returns the token ids of what is kept.

    Results are written below ``out``, by default a new folder for each run. A stage whose result is
    there is not repeated. Results that this run wrote are removed once the next stage has finished.
    """
    out = out or scratch_dir(spark, "corpus")
    paths = [f"{out}/{number}" for number in range(len(STAGES))]
    done = next((n for n in reversed(range(len(STAGES))) if _stored(spark, paths[n]) is not None), -1)
    docs = _stored(spark, paths[done]) if done >= 0 else load(spark, base, "documents")
    for number in range(done + 1, len(STAGES)):
        STAGES[number][1](spark, docs, base).write.mode("overwrite").parquet(paths[number])
        if number > done + 1:
            _remove(spark, paths[number - 1])
        docs = spark.read.parquet(paths[number])
    return docs
