"""What changed between two preprocessing runs, point by point."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.plans import preprocess
from courtflow.session import cut_lineage, new_work_dir
from courtflow.sources import snapshots, tables

KEY = ["match_id", "occurrence", "point_no"]
BUCKETS = 1 << 16


def checksums(points: DataFrame, columns: list[str], name: str) -> DataFrame:
    """One small row for each bucket of matches: how many points it has and a checksum of them."""
    # A null leaves the hash as it is, so which columns are null is hashed as well.
    whole = F.xxhash64(*columns, F.array(*[F.col(c).isNull() for c in columns]))
    return points.groupBy("_bucket").agg(F.struct(F.count("*"), F.bit_xor(whole)).alias(name))


def diff_points(older: DataFrame, newer: DataFrame) -> DataFrame:
    """One row for each point that only one table has, or that differs in a column that both have.

    Both have unique keys (match_id, occurrence, point_no).  Matches are dealt to
    buckets by a hash.  Only buckets whose checksums differ are compared row by row, so
    two runs with little between them cost little more than reading them.
    """
    shared = sorted(set(older.columns) & set(newer.columns) - set(KEY))
    bucket = F.pmod(F.xxhash64("match_id"), F.lit(BUCKETS))
    old, new = (d.select(*KEY, *shared).withColumn("_bucket", bucket) for d in (older, newer))
    sums = checksums(old, [*KEY, *shared], "old").join(checksums(new, [*KEY, *shared], "new"), "_bucket", "full")
    differing = cut_lineage(sums.where(~F.col("old").eqNullSafe(F.col("new"))).select("_bucket"))
    a, b = (d.join(differing, "_bucket", "left_semi").select(*KEY, F.struct(*shared).alias(name)) for d, name in ((old, "old"), (new, "new")))
    changed = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in shared]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size("_changed") > 0, "changed")
    return (a.join(b, KEY, "full").withColumn("_changed", changed).withColumn("change", change).where("change is not null")
            .select(*KEY, "change", F.when(F.col("change") == "changed", F.array_join("_changed", ",")).alias("changed_columns")))


def run_diff(spark: SparkSession, tables_dir: str, older_run: str | None = None, newer_run: str | None = None) -> DataFrame:
    """Differences between the point tables of two saved runs, given by folder.

    Without folders, the older run is made of the match rows without the file of
    repeats, and the newer one of the verified points of all match rows.
    """
    if older_run is None:
        rows = tables.match_rows(spark, tables_dir).where("source_file <> 'pbp_matches_repeat.csv'")
        older_run = preprocess.run_preprocess(spark, rows, new_work_dir(spark, "older"))["run"]
    if newer_run is None:
        newer_run = new_work_dir(spark, "newer")
        snapshots.write_table(preprocess.verified_points(spark, tables_dir), f"{newer_run}/points")
    return diff_points(*(spark.read.parquet(f"{run}/points") for run in (older_run, newer_run)))
