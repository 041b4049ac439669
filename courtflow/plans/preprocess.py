"""Preprocessing: raw match rows -> validated point table, training table, report.

Jobs here read the ``match_rows`` table (the raw match files as rows) or the
CSV files themselves, clean and key matches, rebuild every point's score with
a per-row fold (no shuffle), validate the rebuilt sets against the declared
score, and report.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.operators import matches as match_ops
from courtflow.operators import points as point_ops
from courtflow.operators import validation
from courtflow.operators.sequence import running_sums
from courtflow.schemas import POINT_TABLE, TRAINING_TABLE
from courtflow.session import checkpoint_root, cut_lineage, new_work_dir
from courtflow.sources import match_files, runs, snapshots, tables

SCORE_STATE_COLUMNS = ["match_id", "occurrence", "point_no", "set_num", "game_num", "sets_p1",
                       "sets_p2", "games_p1", "games_p2", "raw_points_p1", "raw_points_p2",
                       "serving_player", "in_tiebreak", "point_winner"]
POINT_COLUMNS = [f.name for f in POINT_TABLE.fields]
TRAINING_COLUMNS = [f.name for f in TRAINING_TABLE.fields]
MATCH_INFO = ["source_row", "source_file", "match_id", "occurrence", "tournament", "date",
              "player_1", "player_2", "tour", "expected_score", "match_winner"]


# ---------------------------------------------------------------- building blocks

def keyed_matches(raw: DataFrame) -> DataFrame:
    return raw.transform(match_ops.clean_matches).transform(match_ops.with_match_key)


def spread_for_fold(keyed: DataFrame, raw_partitions: int) -> DataFrame:
    """Spread match rows over the cluster before the CPU-heavy score fold.

    A match row expands into hundreds of points, but the rows themselves are small.
    Adaptive execution would gather them in few partitions after the shuffle that
    numbers them, so they are dealt round-robin to four tasks per core, or to as
    many as the input has partitions if those are more.
    """
    return keyed.repartition(max(4 * keyed.sparkSession.sparkContext.defaultParallelism, raw_partitions))


def folded_matches(raw: DataFrame, true_rule: bool = False) -> DataFrame:
    """Keyed matches with rebuilt points/sets, declared sets and validation status."""
    return (spread_for_fold(keyed_matches(raw), raw.rdd.getNumPartitions())
            .transform(lambda d: point_ops.with_score_fold(d, true_rule=true_rule))
            .transform(validation.with_declared_sets)
            .transform(validation.with_reconcile_status)
            .withColumn("n_points", point_ops.point_count(F.col("pbp_sequence"))))


def point_rows(folded: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The point table (state before each point plus its outcome), plus ``extra`` match columns."""
    extra = list(extra or [])
    keep = ["match_id", "occurrence", "tournament", "date", "player_1", "player_2", *extra]
    pts = point_ops.explode_points(folded, keep).transform(point_ops.with_point_features)
    return pts.select(*POINT_COLUMNS, *extra)


def training_rows(points: DataFrame) -> DataFrame:
    return points.select(*TRAINING_COLUMNS)


def ingest_counts(raw: DataFrame, status: DataFrame, points: DataFrame) -> DataFrame:
    """One row of run counts: raw rows, match status rows and point rows.

    The three inputs are tagged and unioned, then counted in one aggregation.
    """
    tagged = (raw.select(F.lit("raw").alias("_kind"), F.lit(None).cast("int").alias("n_points"),
                         F.lit(None).cast("string").alias("status"),
                         F.lit(None).cast("int").alias("server_wins"))
              .unionByName(status.select(F.lit("match").alias("_kind"), "n_points", "status",
                                         F.lit(None).cast("int").alias("server_wins")))
              .unionByName(points.select(F.lit("point").alias("_kind"),
                                         F.lit(None).cast("int").alias("n_points"),
                                         F.lit(None).cast("string").alias("status"),
                                         "server_wins")))
    kind = F.col("_kind")
    c = tagged.agg(
        F.count_if(kind == "raw").alias("raw_rows"),
        F.count_if(kind == "match").alias("total"),
        F.count_if((kind == "match") & (F.col("n_points") == 0)).alias("empty"),
        F.count_if((kind == "match") & (F.col("n_points") > 0) & (F.col("status") == "pass")).alias("passed"),
        F.count_if((kind == "match") & (F.col("n_points") > 0) & (F.col("status") != "pass")).alias("failed"),
        F.count_if(kind == "point").alias("points"),
        F.count_if((kind == "point") & (F.col("server_wins") == 1)).alias("server_points"),
        F.count_if((kind == "point") & (F.col("server_wins") == 0)).alias("returner_points"))
    parsed = F.col("total") - F.col("empty")
    return c.select(
        F.col("total").cast("long"), (F.col("raw_rows") - F.col("total")).cast("long").alias("dropped"),
        parsed.cast("long").alias("parsed"), F.col("empty").cast("long"),
        F.col("passed").cast("long"), F.col("failed").cast("long"),
        F.try_divide(F.col("passed").cast("double"), parsed.cast("double")).alias("pass_rate"),
        F.col("points").cast("long"), F.col("server_points").cast("long"),
        F.col("returner_points").cast("long"))


def with_offsets(matches: DataFrame) -> DataFrame:
    """Add ``_before``: the points of earlier occurrences of the match_id."""
    return running_sums(matches, "match_id", "occurrence", {"_before": F.col("n_points")}, inclusive=False)


def event_rows(points: DataFrame, status: DataFrame) -> DataFrame:
    """Stored point table -> point events with a 0-based point_index per match_id.

    All occurrences of a match_id form one sequence ordered by
    (occurrence, point_no).  The offset of each occurrence is a running sum
    of point counts over the (small) match table, so no window spans a
    match's points.

    Stored points compress so well that the planner, which goes by file size, would
    broadcast them all; so it is told to sort and merge.
    """
    offsets = with_offsets(status.select("match_id", "occurrence", "n_points"))
    return events_from(points.join(offsets.select("match_id", "occurrence", "_before").hint("merge"), ["match_id", "occurrence"]))


def match_events(raw: DataFrame) -> DataFrame:
    """Point events of raw match rows.

    Offsets are set on the match rows before the score is rebuilt.  Each score is
    rebuilt once, and no join or shuffle sees the points.
    """
    keyed = keyed_matches(raw).withColumn("n_points", point_ops.point_count(F.col("pbp_sequence")))
    folded = spread_for_fold(with_offsets(keyed), raw.rdd.getNumPartitions()).transform(point_ops.with_score_fold)
    return events_from(point_rows(folded, ["_before"]))


def events_from(points: DataFrame) -> DataFrame:
    """Point events of point rows that carry their match's offset, ``_before``."""
    return points.select(
        "match_id", (F.col("_before") + F.col("point_no")).cast("int").alias("point_index"),
        "player_1", "player_2", F.col("serving_player").alias("server"), "point_winner",
        "server_wins", "sets_p1", "sets_p2", "games_p1", "games_p2", "points_p1", "points_p2",
        (F.col("in_tiebreak") == 1).alias("in_tiebreak"), (F.col("is_deuce") == 1).alias("is_deuce"),
        (F.col("is_break_point") == 1).alias("is_break_point"),
        (F.lit(20000.0) * (F.col("_before") + F.col("point_no"))).alias("timestamp_ms"))


# ---------------------------------------------------------------- the whole job

def run_preprocess(spark: SparkSession, raw: DataFrame, base: str | None = None) -> dict[str, str]:
    """Preprocess ``raw`` match rows into a new timestamped run folder.

    Writes ``points`` (the point table), ``training`` (its training
    projection), ``matches`` (per-row key and validation status) and
    ``report`` (one row of counts), then the run's log entry.  Returns the
    paths.  The folded match table is persisted once and reused by every
    output.
    """
    base = base or f"{checkpoint_root(spark)}/courtflow"
    started = datetime.now(timezone.utc)
    run_id, path = runs.new_run(base, "preprocess")
    folded = folded_matches(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        snapshots.write_table(point_rows(folded), f"{path}/points", sort_by=["match_id", "occurrence", "point_no"])
        status = folded.select(*MATCH_INFO, "n_points", "status", "bad_set")
        snapshots.write_table(status, f"{path}/matches")
    finally:
        folded.unpersist()
    points = snapshots.read_back(spark, f"{path}/points", POINT_TABLE)
    status = spark.read.parquet(f"{path}/matches")
    snapshots.write_table(training_rows(points), f"{path}/training")
    report = ingest_counts(raw, status, points)
    snapshots.write_table(report, f"{path}/report")
    n_points = spark.read.parquet(f"{path}/report").first()["points"]
    runs.record_run(spark, path, run_id, "preprocess", started, "complete", int(n_points))
    return {"run": path, "points": f"{path}/points", "training": f"{path}/training",
            "matches": f"{path}/matches", "report": f"{path}/report"}


def preprocess_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole preprocessing run over the match rows; returns the stored point table."""
    out = run_preprocess(spark, tables.match_rows(spark, tables_dir))
    return snapshots.read_back(spark, out["points"], POINT_TABLE)


def preprocess_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Whole preprocessing run over the CSV match files in ``folder``."""
    return run_preprocess(spark, match_files.scan_match_files(spark, folder))


def verify_matches(raw: DataFrame, quarantine: str) -> DataFrame:
    """Points of the matches whose rebuilt score agrees with the declared one.

    Each match is rebuilt under the usual serving rule, and if that disagrees,
    under the correct rule for the first server after a tiebreak.  The column
    ``serve_rule`` names the one that agreed.  Matches that agree under neither
    are written to the folder ``quarantine`` with their status under both.
    Match rows without a point are in neither table.
    """
    keyed = (spread_for_fold(keyed_matches(raw), raw.rdd.getNumPartitions())
             .where(F.col("pbp_sequence").rlike(f"[{point_ops.POINT_CHARS}]")))

    def judged(matches: DataFrame, rule: str) -> DataFrame:
        """The matches with their status under the rule, stored, so that no score is rebuilt for it again."""
        return cut_lineage(point_ops.with_score_fold(matches, true_rule=rule == "true_serve")
                           .transform(validation.with_declared_sets).transform(validation.with_reconcile_status)
                           .select(*matches.columns, F.col("status").alias(f"{rule}_status")))

    def agreed(matches: DataFrame, rule: str) -> DataFrame:
        passed = matches.where(F.col(f"{rule}_status") == "pass").withColumn("serve_rule", F.lit(rule))
        return point_rows(point_ops.with_score_fold(passed, true_rule=rule == "true_serve"), extra=["serve_rule"])

    first = judged(keyed, "reference")
    second = judged(first.where("reference_status <> 'pass'"), "true_serve")
    snapshots.write_table(second.where("true_serve_status <> 'pass'").select(
        *MATCH_INFO, "reference_status", "true_serve_status"), quarantine)
    return agreed(first, "reference").unionByName(agreed(second, "true_serve"))


def verified_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trustworthy part of the point table; the other matches go to a quarantine table."""
    points = verify_matches(tables.match_rows(spark, tables_dir), new_work_dir(spark, "quarantine"))
    return points.select(
        "match_id", "occurrence", "point_no", "serve_rule", "player_1", "player_2", "set_num", "game_num", "sets_p1",
        "sets_p2", "games_p1", "games_p2", "points_p1", "points_p2", "serving_player", "in_tiebreak", "is_deuce",
        "is_break_point", "point_winner", "server_wins")


# ---------------------------------------------------------------- single-step jobs

def match_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """All raw rows of the match files in ``folder``, text untouched."""
    return match_files.scan_match_files(spark, folder)


def match_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = tables.match_rows(spark, tables_dir)
    return match_ops.clean_matches(raw).select(*match_ops.MATCH_COLUMNS)


def match_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed_matches(tables.match_rows(spark, tables_dir)).select("source_row", "match_id",
                                                                      "occurrence")


def _folded(spark: SparkSession, tables_dir: str, true_rule: bool = False) -> DataFrame:
    return folded_matches(tables.match_rows(spark, tables_dir), true_rule=true_rule)


def point_expand(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts = point_ops.explode_points(_folded(spark, tables_dir), ["match_id", "occurrence"])
    return pts.select("match_id", "occurrence", "point_no", "server_wins", "is_ace",
                      "is_double_fault")


def score_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts = point_ops.explode_points(_folded(spark, tables_dir), ["match_id", "occurrence"])
    return pts.select(*SCORE_STATE_COLUMNS)


def score_state_true_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``score_state`` with the correct first server after a tiebreak set."""
    pts = point_ops.explode_points(_folded(spark, tables_dir, true_rule=True),
                                   ["match_id", "occurrence"])
    return pts.select(*SCORE_STATE_COLUMNS)


def point_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts = point_ops.explode_points(_folded(spark, tables_dir), ["match_id", "occurrence"])
    return pts.transform(point_ops.with_point_features).select(
        "match_id", "occurrence", "point_no", "points_p1", "points_p2", "is_deuce", "is_break_point")


def set_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return point_ops.completed_sets(_folded(spark, tables_dir), ["match_id", "occurrence"])


def declared_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = match_ops.clean_matches(tables.match_rows(spark, tables_dir))
    return validation.declared_set_rows(clean)


def score_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = _folded(spark, tables_dir)
    return f.where(F.col("n_points") > 0).select("source_row", "match_id", "occurrence", "status",
                                                 "bad_set")


def ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = tables.match_rows(spark, tables_dir)
    f = folded_matches(raw)
    return ingest_counts(raw, f.select("n_points", "status"), point_rows(f))


def error_samples(spark: SparkSession, tables_dir: str, limit: int = 20) -> DataFrame:
    """The first ``limit`` validation failures in source order, as log messages."""
    f = _folded(spark, tables_dir).where((F.col("n_points") > 0) & (F.col("status") != "pass"))
    msg = F.concat(F.lit("["), F.col("source_file"), F.lit("] "), F.col("player_1"), F.lit(" vs "),
                   F.col("player_2"), F.lit(": "), F.col("status"),
                   F.when(F.col("status") == "set_mismatch",
                          F.concat(F.lit(" set "), F.col("bad_set").cast("string"))).otherwise(F.lit("")))
    return f.select("source_row", msg.alias("message")).orderBy("source_row").limit(limit)


def point_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_events(tables.match_rows(spark, tables_dir))


def training_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_rows(point_rows(_folded(spark, tables_dir)))
