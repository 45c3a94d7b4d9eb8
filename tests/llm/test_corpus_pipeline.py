"""The corpus pipeline over a small corpus that is made up for the test, credentials included."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture
def corpus(spark, tmp_path):
    rnd = random.Random(12)
    speak = lambda n: " ".join(rnd.choice("ka lo mi ru te sa ne").strip() + rnd.choice(["n", "ra", "s", "vo", "xi", "ja"]) + str(rnd.randint(0, 99)) for _ in range(n))
    item, prose = speak(40), speak(300)
    rows = [(i, speak(80), "en", "a") for i in range(20)]
    rows += [(30, prose, "en", "a"), (31, prose, "en", "b"), (32, prose.title(), "en", "b")]
    rows += [(40, f"{speak(50)} {item} {speak(50)}", "en", "a"), (41, "short", "en", "a"), (42, None, None, None), (43, "$$ " * 50, "en", "a")]
    rows += [(50, f"{speak(40)} password=made0up0value {speak(40)}", "en", "a"), (51, speak(90), "en", "a"), (51, speak(90), "en", "a"), (None, speak(60), "en", "a")]
    docs = [(i, t, lang, s, len(t or "")) for i, t, lang, s in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_takes_effect(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    for name in ("number", "row", "spans", "leaked", "text_key", "ledger", "component_id"):
        docs = docs.withColumn(name, F.lit("own"))
    columns, ids = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, corpus).checkpoint()
        assert docs.columns == columns, name
        ids[name] = sorted(str(r.doc_id) for r in docs.select("doc_id").collect())
    clean = sorted([str(i) for i in range(20)] + ["50", "None"])
    assert ids["quality rules"] == sorted([*clean, "30", "31", "32", "40", "51", "51"])
    assert ids["near duplicates"] == sorted([*clean, "30", "40", "51", "51"])  # different texts that share an id
    assert ids["benchmark decontamination"] == ids["secret scan"] == sorted([*clean, "30", "51", "51"])
    text = docs.where("doc_id = 50").first()
    assert "made0up0value" not in text.text and "[credential]" in text.text and text.n_chars == len(text.text)


def test_run(spark, corpus):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    found = corpus_pipeline.run(spark, corpus)
    assert found.columns == ["doc_id", "n_tokens", "ids"]
    assert found.count() == 25


def test_goes_on_after_the_last_finished_stage(spark, corpus, tmp_path, monkeypatch):
    calls = []

    def stage(name, fail=False):
        def apply(spark, docs, base):
            calls.append(name)
            if fail:
                raise RuntimeError("stopped")
            return docs.withColumn(name, F.lit(1))
        return name, apply

    out = f"{tmp_path}/out"
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a"), stage("b"), stage("c", fail=True)])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, corpus, out)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a"), stage("b"), stage("c")])
    found = corpus_pipeline.run(spark, corpus, out)
    assert calls == ["a", "b", "c", "c"]
    assert found.columns[-3:] == ["a", "b", "c"] and found.count() == spark.read.parquet(f"{corpus}/documents.parquet").count()
    assert not os.path.exists(f"{out}/0")
