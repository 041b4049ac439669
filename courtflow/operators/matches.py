"""Raw match rows -> clean, keyed matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtflow.functions.text import strip
from courtflow.operators.sequence import row_ordinals

MATCH_COLUMNS = ["source_row", "source_file", "player_1", "player_2", "pbp_sequence",
                 "tournament", "date", "match_winner", "expected_score", "adf_flag"]


def clean_matches(raw: DataFrame) -> DataFrame:
    """Trim every text field, rename, cast, and drop unusable rows.

    A row is dropped when its point sequence or either player is empty after
    trimming, or its winner is not exactly ``1`` or ``2``.  ``adf_flag`` is 0
    when empty or not an integer.  ``pbp_id``, the raw ``tny_name`` and the
    trimmed ``tour`` ride along for keys and reports.
    """
    trimmed = raw.select(
        "source_row", "source_file",
        strip(F.col("server1")).alias("player_1"),
        strip(F.col("server2")).alias("player_2"),
        strip(F.col("pbp")).alias("pbp_sequence"),
        strip(F.col("tny_name")).alias("tournament"),
        strip(F.col("date")).alias("date"),
        strip(F.col("winner")).alias("_winner"),
        strip(F.col("score")).alias("expected_score"),
        F.coalesce(strip(F.col("adf_flag")).try_cast("int"), F.lit(0)).alias("adf_flag"),
        strip(F.col("pbp_id")).alias("pbp_id"),
        F.coalesce(F.col("tny_name"), F.lit("")).alias("tny_name_raw"),
        strip(F.col("tour")).alias("tour"),
    )
    kept = trimmed.where((F.col("pbp_sequence") != "") & (F.col("player_1") != "")
                         & (F.col("player_2") != "") & F.col("_winner").isin("1", "2"))
    return (kept.withColumn("match_winner", F.col("_winner").cast("int")).drop("_winner")
            .select(*MATCH_COLUMNS, "pbp_id", "tny_name_raw", "tour"))


def with_match_key(matches: DataFrame, chunk_size: int = 1 << 20) -> DataFrame:
    """Add ``match_id`` and ``occurrence``.

    The key prefix is the trimmed pbp_id, or else ``date + '_' + tny_name``
    trimmed as a whole.  ``prefix_player1_player2`` has its spaces replaced by
    ``_`` and is cut to 120 characters.  ``occurrence`` numbers rows sharing a
    match_id by source_row; the numbering is a skew-safe running count, so one
    key repeated across many rows never lands in one task.
    """
    prefix = F.when(F.col("pbp_id") != "", F.col("pbp_id")).otherwise(
        strip(F.concat(F.col("date"), F.lit("_"), F.col("tny_name_raw"))))
    raw_id = F.concat_ws("_", prefix, F.col("player_1"), F.col("player_2"))
    keyed = matches.withColumn("match_id", F.substring(F.translate(raw_id, " ", "_"), 1, 120))
    ordered = row_ordinals(keyed, "match_id", ["source_row"], "occurrence", chunk_size=chunk_size)
    return ordered.withColumn("occurrence", F.col("occurrence").cast("int"))
