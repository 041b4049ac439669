"""Prepare a training corpus: from raw documents to token ids.

The stages drop low-quality documents, remove repeated lines, keep one document
of each group of near-duplicates, mix the sources to their target weights, and
encode the texts.  Each stage reads what the stage before it wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.llm import lines, mixing, pieces, quality, simhash
from courtflow.session import new_work_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier rejects; it learns from the labels table."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score_quality(docs.select(COLUMNS), model).where("predicted = 1").select(COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match an earlier one.  No document goes; one that only repeats others is left empty."""
    return lines.dedupe_lines(docs.select(COLUMNS)).select(
        *[F.length("text").cast("long").alias(c) if c == "n_chars" else c for c in COLUMNS])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group.  Rows without a doc_id stay."""
    others = simhash.near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.select(COLUMNS).join(others, "doc_id", "left_anti").select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source's words meet its target.

    Rows that repeat a doc_id take the same number of copies, the largest.
    """
    copies = (mixing.mix(mixing.sized(docs)).groupBy(F.col("doc_id").alias("_doc_id"))
              .agg(F.max("copies").alias("_copies")).where("_copies > 0"))
    return (docs.select(COLUMNS).join(copies, F.col("doc_id").eqNullSafe(F.col("_doc_id")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(COLUMNS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return pieces.encode_texts(docs, pieces.read_model())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored below ``spark.checkpoint.dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
