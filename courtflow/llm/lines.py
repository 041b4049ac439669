r"""Remove lines that repeat an earlier line of the corpus, exactly or nearly.

Lines are compared as sets of lower-cased words by an exact set-similarity join.
The words of a line are ordered by rarity.  Two sets with a Jaccard similarity of
at least ``percent`` must share a word among the first few (the prefix), so only
lines that meet there are looked at.  Length and position filters, and a 64-bit
sketch of each set, then rule out nearly all of these.  For the sets that are
left, the words are fetched and the Jaccard similarity is computed exactly.

A line with many variants must not give a row for each pair of them.  So a set
is first compared with the earliest one that shares a word of its prefix, which
settles nearly all variants.  Only the others are compared with every set left.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.session import cut_lineage, new_work_dir

BLANK = r"[\x20\x09-\x0D]+"
BUCKETS = 1 << 18
PERCENT = 80


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), BLANK), "")


def common_words(docs: DataFrame) -> Column:
    """For each of ``BUCKETS`` hash values of a word, how common it is in the whole corpus (log2 of the count).

    The table is a scalar subquery, so that query plans refer to it and don't contain it.
    """
    counted = (docs.select(F.explode(words(F.col("text"))).alias("word"))
               .groupBy(F.pmod(F.xxhash64("word"), F.lit(BUCKETS)).alias("id")).count())
    level = F.coalesce(F.ceil(F.log2(F.col("count") + 1)), F.lit(0)).cast("byte")
    table = (docs.sparkSession.range(BUCKETS).join(counted, "id", "left")
             .agg(F.sort_array(F.collect_list(F.struct("id", level.alias("level")))).alias("found")))
    return cut_lineage(table.select("found.level")).scalar()


def word_set(lines: DataFrame, levels: Column) -> DataFrame:
    """Replace ``line`` by ``codes``: its distinct words as longs in order of rarity, commonness first, then 56 bits of hash."""
    def code(key: Column) -> Column:
        level = F.get("levels", F.pmod(key, F.lit(BUCKETS)).cast("int")).cast("long")
        return level * (1 << 56) + F.shiftrightunsigned(key, 8)

    others = [c for c in lines.columns if c != "line"]
    keys = F.transform(words(F.col("line")), lambda word: F.xxhash64(word))
    # A lambda function can't hold a subquery itself, so a column hands it in.
    # As it is used once, the optimiser puts it in place and no row carries it.
    return (lines.withColumn("levels", levels)
            .select(*others, F.sort_array(F.array_distinct(F.transform(keys, code))).alias("codes")))


def prefix_size(size: Column, percent: int) -> Column:
    return size - F.floor((size * percent + 99) / 100).cast("int") + 1


def side(name: str) -> dict[str, Column]:
    return {c: F.col(f"{name}.{c}") for c in ("size", "pos", "sketch")}


def may_match(a: dict[str, Column], b: dict[str, Column], percent: int) -> Column:
    """Length, position and sketch filters for two sets that share a word at the positions ``pos``."""
    both = a["size"] + b["size"]
    overlap = F.floor((both * percent + 99 + percent) / (100 + percent))
    return ((F.least(a["size"], b["size"]) * 100 >= F.greatest(a["size"], b["size"]) * percent)
            & (F.least(a["size"] - a["pos"], b["size"] - b["pos"]) >= overlap)
            & (F.bit_count(a["sketch"].bitwiseXOR(b["sketch"])) <= both - 2 * overlap))


def filed(sets: DataFrame, *more: str) -> DataFrame:
    """One row for each set and word of its prefix."""
    return sets.select("same", "size", "sketch", *more, F.posexplode("prefix").alias("pos", "word"))


def described(percent: int) -> list[Column]:
    """Columns of a set from its ``codes``: identity, size, sketch and prefix.

    Each word flips one of the sketch's 64 bits, so the sketches of two sets
    differ in no more bits than the sets differ in words.
    """
    codes = F.col("codes")
    one = F.lit(1).cast("long")
    sketch = F.aggregate(codes, F.lit(0).cast("long"), lambda a, w: a.bitwiseXOR(
        F.call_function("shiftleft", one, w.bitwiseAND(F.lit(63)).cast("int"))))
    prefix = F.transform(F.slice(codes, F.lit(1), F.greatest(prefix_size(F.size(codes), percent), F.lit(0))), lambda w: F.hash(w))
    return [F.xxhash64(codes).alias("same"), F.size(codes).alias("size"), sketch.alias("sketch"), prefix.alias("prefix")]


def among(ids: DataFrame, *names: str) -> Column:
    """A cheap test that holds for every key of ``ids`` and for few others, while there are under a million or so.

    It looks up a table of 2^20 bits, whatever the number of keys.  It only saves
    work: an exact join must follow.
    """
    bit = F.pmod(F.xxhash64(*names), F.lit(1 << 20))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int"))
    place = F.shiftright(bit, 6).cast("int")
    filled = ids.groupBy(place.cast("long").alias("id")).agg(F.bit_or(mask).alias("bits"))
    table = (ids.sparkSession.range(1 << 14).join(filled, "id", "left")
             .agg(F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("found")))
    return F.get(cut_lineage(table.select("found.bits")).scalar(), place).bitwiseAND(mask) != 0


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each query's shuffle files when it ends: every step here stores its result and runs once."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def distinct_sets(lines: DataFrame) -> DataFrame:
    """One row for each set: where it comes first and how many lines have it."""
    found = lines.groupBy("same").agg(F.min(F.struct("doc_id", "at", "size", "sketch", "prefix")).alias("one"),
                                      F.count("*").alias("times"))
    return cut_lineage(found.select("same", "one.size", "one.sketch", "one.prefix",
                                    F.struct("one.doc_id", "one.at").alias("first"), "times"))


def possible_sets(sets: DataFrame, percent: int) -> DataFrame:
    """The sets that pass the filters with some other one."""
    rows = filed(sets).repartition("word")
    a, b = rows.alias("a"), rows.alias("b")
    possible = a.join(b, (F.col("a.word") == F.col("b.word")) & (F.col("a.same") != F.col("b.same"))
                      & may_match(side("a"), side("b"), percent), "left_semi").select("same").distinct()
    return cut_lineage(sets.join(possible, "same").drop("times"))


def wide_sketch(codes: Column) -> Column:
    """Four longs: a sketch like that of ``described`` with 256 bits, which tells longer lines apart."""
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")

    def quarter(k: int) -> Column:
        own = F.filter(codes, lambda w: F.shiftright(w, 6).bitwiseAND(F.lit(3)) == k)
        return F.aggregate(own, zero, lambda a, w: a.bitwiseXOR(
            F.call_function("shiftleft", one, w.bitwiseAND(F.lit(63)).cast("int"))))

    return F.array(*map(quarter, range(4)))


def fetch_words(docs: DataFrame, sets: DataFrame, levels: Column) -> DataFrame:
    """(wanted, codes): the words of each set, read from the line where it comes first."""
    places = sets.select("first.doc_id", "first.at", F.col("same").alias("wanted"))
    return cut_lineage(docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
                       .where(among(places, "doc_id", "at")).join(places, ["doc_id", "at"])
                       .select("wanted", "line").transform(word_set, levels)
                       .where(F.xxhash64("codes") == F.col("wanted")).dropDuplicates(["wanted"]))


def similar(pairs: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """Sets of the pairs (same, other) whose Jaccard similarity is high enough."""
    one = known.select(F.col("wanted").alias("same"), F.col("codes").alias("a"))
    two = known.select(F.col("wanted").alias("other"), F.col("codes").alias("b"))
    shared = F.size(F.array_intersect("a", "b")) * (100 + percent)
    return cut_lineage(pairs.join(one, "same").join(two, "other")
                       .where(shared >= (F.size("a") + F.size("b")) * percent).select("same").distinct())


def later_sets(sets: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """Sets that are similar to one that comes first earlier."""
    wide = known.select(F.col("wanted").alias("same"), wide_sketch(F.col("codes")).alias("wide"))
    rows = filed(cut_lineage(sets.join(wide, "same")), "first", "wide")
    both = F.col("a.size") + F.col("b.size")
    apart = sum(F.bit_count(F.col("a.wide")[k].bitwiseXOR(F.col("b.wide")[k])) for k in range(4))
    earlier = ((F.col("a.first") > F.col("b.first")) & may_match(side("a"), side("b"), percent)
               & ((both - apart) * (100 + percent) >= 2 * percent * both))
    heads = rows.groupBy("word").agg(F.min(F.struct("first", "same", "size", "sketch", "pos", "wide")).alias("b"))
    settled = similar(rows.alias("a").join(heads, "word").where(earlier).groupBy("a.same")
                      .agg(F.min(F.struct("b.first", "b.same")).alias("b")).select("same", F.col("b.same").alias("other")),
                      known, percent)
    a, b = rows.join(settled, "same", "left_anti").alias("a"), rows.alias("b")
    pairs = a.join(b, (F.col("a.word") == F.col("b.word")) & earlier).select("a.same", F.col("b.same").alias("other"))
    return settled.union(similar(pairs.distinct(), known, percent))


def repeated_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, removed): positions of the lines that match an earlier one, for documents that have any."""
    spark = docs.sparkSession
    path = new_work_dir(spark, "lines")
    with short_lived_shuffles(spark):
        levels = common_words(docs)
        (docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
         .transform(word_set, levels)
         .select("doc_id", "at", *described(percent)).write.parquet(path))
        lines = spark.read.parquet(path).where(F.col("size") > 0)
        every = distinct_sets(lines)
        sets = possible_sets(every, percent)
        later = later_sets(sets, fetch_words(docs, sets, levels), percent)
        verdict = every.select("same", "first", "times").join(later.withColumn("later", F.lit(True)), "same", "left").where("times > 1 or later")
        removed = cut_lineage(lines.select("same", "doc_id", "at").join(verdict, "same")
                              .where(F.col("later") | (F.struct("doc_id", "at") != F.col("first")))
                              .groupBy("doc_id").agg(F.collect_set("at").alias("removed")))
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return removed


def marked(places: Column, keep: bool) -> Column:
    return F.transform(places, lambda at: F.struct(at.alias("at"), F.lit(keep).alias("keep")))


def dedupe_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` without the lines that match an earlier line; adds ``removed``, the positions of these lines.

    Earlier means a smaller doc_id, or the same document further up.  A line
    matches if its word set has a Jaccard similarity of ``percent`` or more.
    Lines without a word always stay.  No document goes: one that repeats others
    entirely keeps an empty text.  Null texts stay null, and documents without a
    doc_id stay as they are.  Rows that repeat a doc_id count as one document.
    """
    found = repeated_lines(docs, percent).withColumnRenamed("doc_id", "_doc_id")
    parts = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("_removed"))
    marks = F.sort_array(F.concat(marked(kept, True), marked(F.col("_removed"), False)))
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(
        F.array_join(F.zip_with(parts, marks, lambda part, mark: F.when(mark["keep"], part)), "\n"))
    joined = docs.join(found.withColumnRenamed("removed", "_removed"), F.col("doc_id") == F.col("_doc_id"), "left")
    return joined.select(*[text.alias("text") if c == "text" else F.col(c) for c in docs.columns],
                         F.coalesce(F.sort_array("_removed"), F.array().cast("array<int>")).alias("removed"))


def dedupe_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without repeated lines, and which lines went."""
    return dedupe_lines(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
