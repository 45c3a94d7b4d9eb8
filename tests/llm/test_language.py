"""Language profiles: the distance against a plain count, and held-out accuracy on the test tables."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from crosslink.llm import jobs
from crosslink.llm.language import PLACES, WORD, Profiles, code, codes, ngrams, predict_languages


def test_distance_equals_a_plain_count():
    own = Profiles({"aa": ["a", "_a", "la", "o"], "bb": ["b", "o", "_b", "bo"]})
    for text in ["la la bo", "bob o", "Aa ob la", "o", "zz \U00020000a é", "zebra " * 9 + "bo"]:
        counts = Counter(g for w in WORD.findall(text.lower()) for g in ngrams(w))
        order = sorted(counts, key=lambda g: (-counts[g], g))
        off = {lang: sum(abs(i - grams.index(g)) if g in grams else PLACES for i, g in enumerate(order)) for lang, grams in own.ranked.items()}
        lang, score = own.predict(text)
        assert lang == min(off, key=off.get)
        assert abs(score - (1 - off[lang] / (PLACES * len(order)))) < 1e-12


def test_numbers_stand_for_ngrams():
    for word in ["a", "ab", "été", "\U00020000a"]:
        assert sorted(codes(word)) == [code(gram) for gram in sorted(ngrams(word))]


def test_odd_rows(spark):
    own = Profiles({"aa": ["a"], "bb": ["b"]})
    rows = [(1, None, "x"), (1, "12 !?", "x"), (2, "", "x"), (None, "b", "x"), (3, "zz", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    found = sorted((str(r.doc_id), r.lang_pred) for r in predict_languages(docs, own).collect())
    assert found == [("1", "und"), ("1", "und"), ("2", "und"), ("3", "aa"), ("None", "bb")]
    assert predict_languages(docs, Profiles({})).where("lang_pred != 'und'").count() == 0
    assert predict_languages(docs.limit(0), own).count() == 0


def test_held_out_accuracy(spark, sf_medium):
    found = jobs.document_languages(spark, sf_medium)
    truth = spark.read.parquet(f"{sf_medium}/documents.parquet").select("doc_id", "lang")
    right = found.where("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right >= 0.97
