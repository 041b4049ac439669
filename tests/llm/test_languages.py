"""Language identification by held-out accuracy, and on odd texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from courtflow.llm import languages


def test_held_out_documents_get_their_language(spark, data_root):
    found = languages.identify_documents(spark, f"{data_root}/sf0.01")
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    judged = found.join(docs, "doc_id").where("held_out and lang is not null")
    right, certain, wrong_certain = judged.agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.avg((~F.col("rejected")).cast("double")),
        F.count_if((F.col("lang") != F.col("lang_pred")) & ~F.col("rejected"))).first()
    assert right > 0.97
    assert certain > 0.9
    assert wrong_certain <= 0.01 * judged.count()


def test_odd_texts_and_labels(spark):
    # Two made-up languages with different letters.
    rows = [(i, "abba dabba bada " * 20, "one") for i in range(30)] + [(i, "xyzzy yzyx zyxy " * 20, "two") for i in range(30, 40)]
    rows += [(50, None, "one"), (51, "123 !?", "two"), (52, "abba bada dabba", None)]
    learned = languages.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert list(learned) == ["one", "two"]
    texts = [None, "", " 12 _", "dabba ABBA! bada", "Zyxy xyzzy, yzyx", "é", " ".join(random.Random(1).choices(["zyxy", "yzyx", "xyzzy"], k=200_000))]
    table = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = [r.found for r in table.select("id", languages.language("text", learned).alias("found")).orderBy("id").collect()]
    assert [r.lang_pred for r in found] == ["und", "und", "und", "one", "two", "one", "two"]
    assert [r.rejected for r in found][:6] == [True, True, True, False, False, True]
    assert all(0 <= r.score <= 1 for r in found)
    empty = languages.learn_languages(table.limit(0).select("id", "text", F.lit(None).cast("string").alias("lang")).toDF("doc_id", "text", "lang"))
    assert table.select(languages.language("text", empty).alias("found")).where("found.lang_pred <> 'und'").count() == 0
