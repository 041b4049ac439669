"""Declared schemas.  Jobs read with these and never infer."""

from pyspark.sql import types as T

S, I, L, D, B, TS = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                     T.BooleanType(), T.TimestampType())


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw match rows as they come from the match files (every field text).
MATCH_ROWS = _struct(
    ("source_row", L), ("source_file", S), ("pbp_id", S), ("date", S), ("tny_name", S),
    ("tour", S), ("draw", S), ("server1", S), ("server2", S), ("winner", S), ("pbp", S),
    ("score", S), ("adf_flag", S), ("wh_minutes", S))

# Column order of the two CSV layouts of the match files.
FULL_LAYOUT = ["pbp_id", "date", "tny_name", "tour", "draw", "server1", "server2",
               "winner", "pbp", "score", "adf_flag", "wh_minutes"]
COMPACT_LAYOUT = ["date", "tny_name", "tour", "draw", "server1", "server2",
                  "winner", "pbp", "score", "adf_flag"]

# Point events as delivered by the replay feed.
POINT_FEED = _struct(
    ("match_id", S), ("point_index", I), ("player_1", S), ("player_2", S), ("server", I),
    ("point_winner", I), ("server_wins", I), ("sets_p1", I), ("sets_p2", I),
    ("games_p1", I), ("games_p2", I), ("points_p1", I), ("points_p2", I),
    ("in_tiebreak", B), ("is_deuce", B), ("is_break_point", B), ("timestamp_ms", D),
    ("arrived_at", TS))

POINT_EVENTS = _struct(*[(f.name, f.dataType) for f in POINT_FEED.fields if f.name != "arrived_at"])

ODDS_LOG = _struct(
    ("match_id", S), ("point_index", I), ("p1_win_prob", D), ("p2_win_prob", D),
    ("p_server_wins", D), ("latency_ms", D), ("p1_set_win", D), ("p2_set_win", D),
    ("published_at", TS), ("run_key", L))

POINT_SCORES = _struct(
    ("match_id", S), ("point_index", I), ("model", S), ("server_wins", I), ("p_server_wins", D))

RUN_LOG = _struct(
    ("run_key", L), ("run_id", S), ("stage", S), ("started_at", TS), ("path", S),
    ("status", S), ("row_count", L))

PLAYER_CODES = _struct(("player", S), ("code", L))

# The point table: state before each point plus its outcome.
POINT_TABLE = _struct(
    ("match_id", S), ("occurrence", I), ("point_no", I), ("tournament", S), ("date", S),
    ("player_1", S), ("player_2", S), ("set_num", I), ("game_num", I), ("sets_p1", I),
    ("sets_p2", I), ("games_p1", I), ("games_p2", I), ("points_p1", I), ("points_p2", I),
    ("serving_player", I), ("in_tiebreak", I), ("is_deuce", I), ("is_break_point", I),
    ("is_ace", I), ("is_double_fault", I), ("point_winner", I), ("server_wins", I))

# The 12 model features, in vector order, as named in the point table.
FEATURES = ["player_1", "player_2", "sets_p1", "sets_p2", "games_p1", "games_p2",
            "points_p1", "points_p2", "serving_player", "in_tiebreak", "is_deuce",
            "is_break_point"]

TRAINING_TABLE = _struct(
    ("match_id", S), ("occurrence", I), ("point_no", I), ("player_1", S), ("player_2", S),
    ("sets_p1", I), ("sets_p2", I), ("games_p1", I), ("games_p2", I), ("points_p1", I),
    ("points_p2", I), ("serving_player", I), ("in_tiebreak", I), ("is_deuce", I),
    ("is_break_point", I), ("server_wins", I))

ODDS = _struct(
    ("match_id", S), ("point_index", I), ("p_server_wins", D), ("p1_win_prob", D),
    ("p2_win_prob", D), ("p1_serve_rate", D), ("p2_serve_rate", D), ("p1_set_win", D),
    ("p2_set_win", D))

TABLES = {
    "match_rows": MATCH_ROWS,
    "point_feed": POINT_FEED,
    "odds_log": ODDS_LOG,
    "point_scores": POINT_SCORES,
    "run_log": RUN_LOG,
    "player_codes": PLAYER_CODES,
}
