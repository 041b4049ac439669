"""Mix sources to target weights by entropy balancing.

Each source gets a target number of words.  Of all ways to reweight the
documents that meet the targets, entropy balancing takes the one closest to the
corpus as it is, measured per word.  Its dual is convex, and Newton's method
solves it: a document's rate is exp(multiplier of its source).  A dual step
needs the words of all documents only as one total per source, so the totals
are summed over the cluster once and the steps run on one row per source.
The rates are then rounded into whole copies without losing the targets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtflow.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
NEWTON_STEPS = 60
# A document with more than 1/512 of its source's words is rounded one by one.
LARGE = 512
SALTS = 16


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, most: int) -> DataFrame:
    """Add ``target`` to a table of (source, source_size) with one row per source.

    In code-point order, null last, sources weigh 1, 2, 3, 1, 2, 3, ...  They
    share the sum of all sizes by weight.  No target exceeds ``most`` times the
    source's size; the excess goes to the others by weight.
    """
    everything = Window.partitionBy()
    weight = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(3)) + 1
    weighed = sources.withColumn("_weight", weight).withColumn("_cap", F.col("source_size") * most)
    filling = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    # Sources fill up in the order of cap over weight.  If the first k are full,
    # the others stand at this level; the highest level is the one that holds.
    full = F.coalesce(F.sum("_cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - full) / open_weight
    return (weighed.withColumn("_level", level)
            .withColumn("_level", F.max("_level").over(everything))
            .withColumn("target", F.least(F.col("_cap").cast("double"), F.col("_weight") * F.col("_level")))
            .drop("_weight", "_cap", "_level"))


def tilted_rate(size: str, target: str) -> Column:
    """exp(m) at the minimum of the dual ``size * exp(m) - target * m``, by Newton steps from 0."""
    step = lambda m, _: m - 1 + F.col(target) / (F.col(size) * F.exp(m))
    solved = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0), step)
    return F.when(F.col(size) > 0, F.exp(solved)).otherwise(F.lit(0.0))


def _round_large(large: DataFrame, most: int) -> DataFrame:
    """Copies of the large documents, largest first; each takes over the error so far."""
    state = "struct<error:double,copies:array<int>>"
    listed = large.groupBy("source").agg(  # under LARGE documents a source
        F.sort_array(F.collect_list(F.struct("size", "doc_id")), asc=False).alias("docs"),
        F.first("source_size").alias("source_size"), F.first("target").alias("target"), F.first("rate").alias("rate"))

    def take(so_far: Column, doc: Column) -> Column:
        wish = F.col("rate") + so_far["error"] / doc["size"]
        copies = F.least(F.lit(most), F.greatest(F.lit(0), F.floor(wish + 0.5))).cast("int")
        return F.struct((so_far["error"] + (F.col("rate") - copies) * doc["size"]).alias("error"),
                        F.concat(so_far["copies"], F.array(copies)).alias("copies"))

    start = F.struct(F.lit(0.0).alias("error"), F.array().cast("array<int>").alias("copies")).cast(state)
    return listed.withColumn("rounded", F.aggregate("docs", start, take))


def mix(docs: DataFrame, most: int = 3) -> DataFrame:
    """Decide how many copies of each document the mix takes.

    ``docs`` has doc_id, source and size (words).  Returns doc_id, source,
    size, source_size, target and copies (0 to ``most``) for every row, repeated
    rows included.  The copies' words meet each source's target to within about
    one of its smaller documents.  Documents of size 0 take 0 copies.  An empty
    table gives an empty result.  The result depends on the rows alone, not on
    their order.
    """
    sources = source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")), most)
    sources = cut_lineage(sources.withColumn("rate", tilted_rate("source_size", "target")))
    names = ["source_size", "target", "rate"]
    rated = docs.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    is_large = F.col("size") * LARGE > F.col("source_size")
    rounded = cut_lineage(_round_large(rated.where(is_large), most))
    large = rounded.select("source", "source_size", "target", F.explode(
        F.arrays_zip("docs", F.col("rounded.copies").alias("copies"))).alias("_doc")).select(
        "_doc.docs.doc_id", "source", "_doc.docs.size", "source_size", "target", "_doc.copies")

    # The others take copies evenly along their order by size.  Whatever error
    # the large ones left is spread over them.
    small = rated.where(~is_large & (F.col("size") > 0)).withColumn("_salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)))
    tallies = small.groupBy("source", "size", "_salt").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("source").orderBy("size", "_salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = tallies.select(F.col("source").alias("_source"), F.col("size").alias("_size"), F.col("_salt").alias("_s"),
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
                            F.sum(F.col("_n") * F.col("size")).over(Window.partitionBy("source")).alias("_words"))
    errors = rounded.select(F.col("source").alias("_from"), F.col("rounded.error").alias("_error"))
    starts = starts.join(errors, F.col("_source").eqNullSafe(F.col("_from")), "left").drop("_from")
    rate = F.least(F.lit(float(most)), F.greatest(F.lit(0.0), F.col("rate") + F.coalesce("_error", F.lit(0.0)) / F.col("_words")))
    place = F.col("_start") + F.row_number().over(Window.partitionBy("source", "size", "_salt").orderBy("doc_id")) - 1
    small = (small.join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))
                        & (F.col("_salt") == F.col("_s")))
             .withColumn("_rate", rate).withColumn("_place", place)
             .withColumn("copies", (F.floor((F.col("_place") + 1) * F.col("_rate") + 0.5)
                                    - F.floor(F.col("_place") * F.col("_rate") + 0.5)).cast("int")))
    empty = rated.where(F.col("size") == 0).withColumn("copies", F.lit(0))
    columns = ["doc_id", "source", "size", "source_size", "target", "copies"]
    return large.select(columns).unionByName(small.select(columns)).unionByName(empty.select(columns))


def sized(docs: DataFrame) -> DataFrame:
    """doc_id, source and size (words) of documents, stored because ``mix`` reads them several times."""
    return cut_lineage(docs.select("doc_id", "source", word_count("text").alias("size")))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that the mix takes of every document, with its source's size and target."""
    return mix(sized(spark.read.parquet(f"{tables_dir}/documents.parquet"))).select("doc_id", "size", "source_size", "target",
                            (F.col("copies") * F.col("size")).cast("long").alias("taken"))
