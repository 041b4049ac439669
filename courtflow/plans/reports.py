"""Reports over the point feed, the odds log and the run log.

Catalogue, scoreboard, lookups, resets, latency figures, calibration of
published odds, the player dictionary and the match split.  Per-match
figures are grouped aggregations with partial aggregation; orderings inside
a match use the chunked helpers in ``operators.sequence``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.operators import encoding, evaluation, splits
from courtflow.operators import feed as feed_ops
from courtflow.operators.sequence import (broadcast_if_small, global_positions, latest_before, row_ordinals,
                                          top_n_per_key, trailing_mean)
from courtflow.plans.replay import default_replay_match, point_events, select_match
from courtflow.session import new_work_dir
from courtflow.sources import runs, tables

SCORE_FIELDS = ["sets_p1", "sets_p2", "games_p1", "games_p2", "points_p1", "points_p2"]


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.point_feed(spark, tables_dir)


# ---------------------------------------------------------------- feed lookups and reports

def match_lookup(spark: SparkSession, tables_dir: str, match_id: str | None = None) -> DataFrame:
    """One match's feed rows (copies once) in point order; an unknown match_id is an error."""
    feed = _feed(spark, tables_dir)
    chosen = match_id if match_id is not None else default_replay_match(feed)
    cols = ["match_id", "point_index", "server", "point_winner", "server_wins", *SCORE_FIELDS,
            "arrived_at"]
    rows = select_match(feed, chosen).select(*cols).distinct()
    return rows.orderBy("point_index", "arrived_at")


def reset_detect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match, rows after its first point whose whole score is back at zero."""
    rows = feed_ops.distinct_rows(_feed(spark, tables_dir))
    zero = F.lit(True)
    for c in SCORE_FIELDS:
        zero = zero & (F.col(c) == 0)
    per_point = rows.groupBy("match_id", "point_index").agg(F.count_if(zero).alias("_z"))
    per_match = per_point.groupBy("match_id").agg(
        F.sum("_z").alias("_all"), F.min_by("_z", "point_index").alias("_first"))
    resets = (F.col("_all") - F.col("_first")).cast("long")
    return per_match.select("match_id", (resets > 0).alias("has_reset"), resets.alias("resets"))


def _match_summary(rows: DataFrame) -> DataFrame:
    """n_points, first-point players and maximum set counts per match.

    The players come from the first point; when several deliveries share it,
    from the earliest arrival (the one feed deduplication keeps).
    """
    first = F.min(F.struct("point_index", "arrived_at", "server_wins", "player_1", "player_2")).alias("_first")
    return rows.groupBy("match_id").agg(
        F.count("*").cast("long").alias("n_points"), first,
        F.max("sets_p1").alias("sets_p1"), F.max("sets_p2").alias("sets_p2"),
    ).select("match_id", "n_points", F.col("_first.player_1").alias("player_1"),
             F.col("_first.player_2").alias("player_2"), "sets_p1", "sets_p2")


def match_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean matches (no score reset), longest first, with a browse label."""
    rows = feed_ops.distinct_rows(_feed(spark, tables_dir))
    clean = reset_detect(spark, tables_dir).where(~F.col("has_reset")).select("match_id")
    summary = _match_summary(rows).join(clean, "match_id", "left_semi")
    label = F.format_string("%s vs %s  (%d pts, %d-%d sets)", "player_1", "player_2", "n_points",
                            "sets_p1", "sets_p2")
    ranked = global_positions(summary.withColumn("label", label),
                              [F.desc("n_points"), F.asc("match_id")], "_pos")
    return ranked.select((F.col("_pos") + 1).cast("int").alias("rank"), "match_id", "n_points",
                         "player_1", "player_2", "sets_p1", "sets_p2", "label")


def longest_matches(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k matches with most points (ties by match_id): what to replay."""
    rows = feed_ops.distinct_rows(_feed(spark, tables_dir))
    top = _match_summary(rows).orderBy(F.desc("n_points"), F.asc("match_id")).limit(k)
    return global_positions(top, [F.desc("n_points"), F.asc("match_id")], "_pos").select(
        (F.col("_pos") + 1).cast("int").alias("rank"), "match_id", "n_points", "player_1", "player_2")


def score_text(prefix: str) -> Column:
    return F.format_string("%d sets  %d games  %d", f"{prefix}sets_p1", f"{prefix}games_p1",
                           f"{prefix}points_p1")


def scoreboard_columns(s: str = "") -> list[Column]:
    """score_p1, score_p2 and status from latest-point columns prefixed by ``s``."""
    c = lambda name: F.col(f"{s}{name}")
    status = F.concat(
        F.lit("Serving: "), F.when(c("server") == 1, c("player_1")).otherwise(c("player_2")),
        F.when(c("in_tiebreak"), F.lit("  [TIEBREAK]")).otherwise(F.lit("")),
        F.when(c("is_break_point"), F.lit("  BREAK POINT")).otherwise(F.lit("")))
    return [F.format_string("%d sets  %d games  %d", c("sets_p1"), c("games_p1"), c("points_p1"))
            .alias("score_p1"),
            F.format_string("%d sets  %d games  %d", c("sets_p2"), c("games_p2"), c("points_p2"))
            .alias("score_p2"),
            status.alias("status")]


LATEST_FIELDS = ["point_index", "arrived_at", "server", "player_1", "player_2", "in_tiebreak",
                 "is_break_point", *SCORE_FIELDS]


def latest_points(feed: DataFrame, upto: int | None = None) -> DataFrame:
    """Per match, its latest point (largest point_index, then latest arrival) up to ``upto``."""
    rows = feed if upto is None else feed.where(F.col("point_index") <= upto)
    latest = rows.groupBy("match_id").agg(F.max(F.struct(*LATEST_FIELDS)).alias("l"))
    return latest.select("match_id", *[F.col(f"l.{c}").alias(c) for c in LATEST_FIELDS])


def scoreboard(spark: SparkSession, tables_dir: str, upto: int | None = None) -> DataFrame:
    """Latest score, server, tiebreak and break-point status of every match."""
    latest = latest_points(_feed(spark, tables_dir), upto)
    return latest.select("match_id", "point_index", *scoreboard_columns())


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_ops.late_events(_feed(spark, tables_dir))


def feed_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly-once events: one row per point key with all its columns, the first arrival kept."""
    return feed_ops.first_arrivals(_feed(spark, tables_dir))


def point_table_io(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the feed as a columnar table and as CSV with a header; read both back.

    Returns the columnar copy read with the declared schema.  The CSV copy is
    checked to read back to the same rows (the job fails otherwise).
    """
    from courtflow.schemas import POINT_FEED
    from courtflow.sources import snapshots

    feed = _feed(spark, tables_dir)
    base = new_work_dir(spark, "point_table_io")
    snapshots.write_table(feed, f"{base}/parquet")
    csv_opts = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    feed.write.options(**csv_opts).option("emptyValue", '""').csv(f"{base}/csv")
    back = snapshots.read_back(spark, f"{base}/parquet", POINT_FEED)
    text = spark.read.options(**csv_opts).option("multiLine", "true").schema(POINT_FEED).csv(f"{base}/csv")
    if not back.exceptAll(text).isEmpty() or not text.exceptAll(back).isEmpty():
        raise RuntimeError("the CSV copy of the point table does not read back to the same rows")
    return back


# ---------------------------------------------------------------- dictionary, codes, splits

def player_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared player codes over the whole feed, saved as a JSON document; returns the table."""
    d = encoding.build_dictionary(_feed(spark, tables_dir))
    path = new_work_dir(spark, "player_dictionary")
    d.write.parquet(f"{path}/table")
    stored = spark.read.parquet(f"{path}/table")
    encoding.save_dictionary(stored, f"{path}/json")
    return stored


def player_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = point_events(_feed(spark, tables_dir))
    codes = tables.player_codes(spark, tables_dir)
    return encoding.with_player_codes(ev, codes).select(
        "match_id", "point_index", "p1_code", "p2_code", "p1_known", "p2_known")


def feature_rows(feed: DataFrame, codes: DataFrame) -> DataFrame:
    """One row per point event with its codes and the 12-feature array (and label)."""
    ev = feed_ops.first_arrivals(feed)
    return encoding.features_array(encoding.with_player_codes(ev, codes))


def feature_assemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = feature_rows(_feed(spark, tables_dir), tables.player_codes(spark, tables_dir))
    return rows.select("match_id", "point_index", "features")


def split_rows(feed: DataFrame, seed: int = 42) -> DataFrame:
    """Point events with the split of their match."""
    ev = point_events(feed)
    return ev.join(splits.match_split(ev, 0.8, seed), "match_id")


def group_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_rows(_feed(spark, tables_dir)).select("match_id", "point_index", "split")


def group_subsample(spark: SparkSession, tables_dir: str, train_fraction: float = 1.0,
                    tune_fraction: float = 0.01) -> DataFrame:
    """Training matches flagged for the training sample and the tuning sample."""
    ev = point_events(_feed(spark, tables_dir))
    train = splits.match_split(ev).where(F.col("split") == "train").select("match_id")
    sample = splits.subsample(train, train_fraction, 42)
    if sample.isEmpty():
        raise ValueError("the training sample is empty")
    tune = splits.subsample(sample, tune_fraction, 43, at_least_one=True)
    return (train.join(sample.withColumn("in_train_sample", F.lit(True)), "match_id", "left")
            .join(tune.withColumn("in_tune_sample", F.lit(True)), "match_id", "left")
            .select("match_id", F.coalesce("in_train_sample", F.lit(False)).alias("in_train_sample"),
                    F.coalesce("in_tune_sample", F.lit(False)).alias("in_tune_sample")))


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = _feed(spark, tables_dir)
    cols = ["player_1", "player_2", *SCORE_FIELDS, "server", "in_tiebreak", "is_deuce",
            "is_break_point", "server_wins"]
    nulls = sum(F.when(F.col(c).isNull(), 1).otherwise(0) for c in cols)
    stats = feed.agg(F.count("*").cast("long").alias("rows"), F.sum(nulls).cast("long").alias("null_cells"),
                     F.count_if(F.col("server_wins") == 1).cast("long").alias("positives"))
    players = encoding.player_names(feed).select(F.count("*")).scalar()
    return stats.select("rows", F.coalesce("null_cells", F.lit(0)).cast("long").alias("null_cells"),
                        "positives", F.try_divide(F.col("positives").cast("double"), F.col("rows"))
                        .alias("positive_rate"), players.cast("long").alias("players"))


def split_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = _feed(spark, tables_dir)
    players = encoding.player_names(feed).select(F.count("*")).scalar()
    return split_rows(feed).groupBy("split").agg(
        F.count("*").cast("long").alias("points"), F.count_distinct("match_id").cast("long").alias("matches"),
        F.avg(F.col("server_wins").cast("double")).alias("win_rate")
    ).select("split", "points", "matches", "win_rate", players.cast("long").alias("players"))


# ---------------------------------------------------------------- odds log

def latest_updates(odds: DataFrame) -> DataFrame:
    """One update per (match_id, point_index): latest published_at, then larger p1_set_win."""
    rest = [c for c in odds.columns if c not in ("match_id", "point_index", "published_at", "p1_set_win")]
    best = F.max(F.struct("published_at", "p1_set_win", *rest)).alias("b")
    return (odds.groupBy("match_id", "point_index").agg(best)
            .select("match_id", "point_index", "b.*").select(*odds.columns))


def odds_smooth(spark: SparkSession, tables_dir: str, width: int = 20) -> DataFrame:
    """Trailing ``width``-update mean of both set chances, per match in point order."""
    upd = latest_updates(feed_ops.distinct_rows(tables.odds_log(spark, tables_dir)))
    ordered = row_ordinals(upd.select("match_id", "point_index", "p1_set_win", "p2_set_win"),
                           "match_id", ["point_index"], "_ord")
    smooth = trailing_mean(ordered, "match_id", "_ord", {"smooth_p1": "p1_set_win",
                                                        "smooth_p2": "p2_set_win"}, width)
    return smooth.select("match_id", "point_index", "smooth_p1", "smooth_p2")


def latency_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latency count, mean, p50, p99 (exact, interpolated), max and points/s per match.

    Exact percentiles aggregate partially: each partial state holds counts per
    distinct latency value, so memory follows the number of distinct values.
    """
    odds = tables.odds_log(spark, tables_dir)
    lat = F.col("latency_ms")
    span = (F.unix_micros(F.max("published_at")) - F.unix_micros(F.min("published_at"))) / F.lit(1e6)
    agg = odds.groupBy("match_id").agg(
        F.count(lat).cast("long").alias("n"), F.avg(lat).alias("mean_ms"),
        F.percentile(lat, F.lit(0.5)).alias("p50_ms"), F.percentile(lat, F.lit(0.99)).alias("p99_ms"),
        F.max(lat).alias("max_ms"), F.count("*").alias("_rows"), span.alias("_span"))
    return agg.where(F.col("n") > 0).select(
        "match_id", "n", "mean_ms", "p50_ms", "p99_ms", "max_ms",
        F.when(F.col("_span") > 0, F.col("_rows") / F.col("_span")).alias("points_per_sec"))


def latency_drift(spark: SparkSession, tables_dir: str, recent: int = 20,
                  budget_ms: float = 200.0) -> DataFrame:
    """Recent (last ``recent`` by point) latency against the match's overall mean."""
    timed = tables.odds_log(spark, tables_dir).where(F.col("latency_ms").isNotNull())
    overall = timed.groupBy("match_id").agg(
        F.avg("latency_ms").alias("overall_ms"), F.percentile("latency_ms", F.lit(0.99)).alias("p99_ms"))
    last = top_n_per_key(timed.select("match_id", "point_index", "published_at", "latency_ms"),
                         "match_id", "point_index", ["published_at", "latency_ms"], recent)
    rec = last.groupBy("match_id").agg(F.avg("latency_ms").alias("recent_ms"))
    out = overall.join(rec, "match_id")
    return out.select("match_id", "overall_ms", "recent_ms",
                      (F.col("recent_ms") - F.col("overall_ms")).alias("delta_ms"), "p99_ms",
                      F.when(F.col("overall_ms") != 0, F.lit(budget_ms) / F.col("overall_ms"))
                      .alias("headroom"))


def approx_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, p90 and p99 latency per match from a mergeable quantile sketch."""
    timed = tables.odds_log(spark, tables_dir).where(F.col("latency_ms").isNotNull())
    q = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], 1000).alias("q")
    return timed.groupBy("match_id").agg(F.count("*").cast("long").alias("n"), q).select(
        "match_id", "n", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"),
        F.col("q")[2].alias("q99"))


def odds_calibration_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published server-win probabilities against the point's outcome, per tenth."""
    odds = tables.odds_log(spark, tables_dir)
    upd = feed_ops.distinct_rows(odds)
    best = F.max(F.struct("published_at", *[c for c in odds.columns if c not in
                                            ("match_id", "point_index", "published_at")])).alias("b")
    latest = upd.groupBy("match_id", "point_index").agg(best).select(
        "match_id", "point_index", F.col("b.p_server_wins").alias("p_server_wins"))
    outcome = feed_ops.first_arrivals(_feed(spark, tables_dir)).select(
        "match_id", "point_index", "server_wins")
    joined = latest.join(outcome, ["match_id", "point_index"])
    return evaluation.calibration_table(joined, []).select("bin", "n", "mean_pred", "mean_actual", "gap")


def price_at_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The set price on show when each point came in, and its age in seconds.

    Any update of the match counts that was published before the point arrived, also
    that of a later point.  The price is null where the match had no update by then.
    """
    events = feed_ops.first_arrivals(_feed(spark, tables_dir)).select("match_id", "point_index", "arrived_at", F.col("arrived_at").alias("at"))
    updates = tables.odds_log(spark, tables_dir).select(
        "match_id", F.col("published_at").alias("at"), F.col("point_index").alias("priced_index"), "p1_set_win")
    found = latest_before(events, updates, "match_id", "at", ["priced_index", "p1_set_win"], [])
    age = (F.unix_micros("arrived_at") - F.unix_micros("found.at")) / F.lit(1e6)
    return found.select("match_id", "point_index", "arrived_at", "found.priced_index", F.col("found.at").alias("published_at"),
                        "found.p1_set_win", age.alias("age_s"))


def latency_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    odds = tables.odds_log(spark, tables_dir)
    run_log = broadcast_if_small(tables.run_log(spark, tables_dir))
    per_run = odds.groupBy("run_key").agg(
        F.count("*").cast("long").alias("updates"), F.count("latency_ms").cast("long").alias("timed"),
        F.avg("latency_ms").alias("mean_ms"), F.max("latency_ms").alias("max_ms"))
    return per_run.join(run_log, "run_key").select("run_key", "run_id", "stage", "status", "updates",
                                                   "timed", "mean_ms", "max_ms")


def latest_run_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest complete run of each stage in the run log."""
    return runs.latest_complete_runs(tables.run_log(spark, tables_dir))
