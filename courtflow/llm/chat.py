r"""Format conversations as training text that reads back exactly.

A turn is written as ``### role:``, a line break, the text and ``</turn>`` with
a line break.  Turns are first written as they are and read back by the same
grammar.  Where that does not give the source again, control strings inside the
texts are escaped: a backslash goes behind their first character
(``<\/turn>``, ``#\## ``), and one more where there already are some, so
unescaping always restores the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, NAMED, CLOSE = "### ", ":\n", "</turn>"
TURNS = "array<struct<role:string,text:string>>"


def escape(text: Column) -> Column:
    text = F.regexp_replace(text, r"<(\\*)/turn>", r"<\\$1/turn>")
    return F.regexp_replace(text, r"#(\\*)## ", r"#\\$1## ")


def unescape(text: Column) -> Column:
    text = F.regexp_replace(text, r"#\\(\\*)## ", r"#$1## ")
    return F.regexp_replace(text, r"<\\(\\*)/turn>", r"<$1/turn>")


def segments(turns: Column, escaped: bool) -> Column:
    """The pieces of the written conversation in order; ``loss`` marks assistant texts."""
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return F.flatten(F.transform(turns, lambda t: F.array(
        piece(F.concat(F.lit(OPEN), F.url_encode(t["role"]), F.lit(NAMED)), F.lit(False)),
        piece(escape(t["text"]) if escaped else t["text"], t["role"] == "assistant"),
        piece(F.lit(CLOSE + "\n"), F.lit(False)))))


def written(pieces: Column) -> Column:
    return F.array_join(F.transform(pieces, lambda s: s["text"]), "")


def read_turns(text: Column) -> Column:
    """Parse a written conversation into its turns (role, text)."""
    parts = F.split(text, OPEN)
    parts = F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0)))

    def turn(part: Column) -> Column:
        role = F.substring_index(part, NAMED, 1)
        body = part.substr(F.length(role) + len(NAMED) + 1, F.length(part))
        return F.struct(F.url_decode(role).alias("role"),
                        unescape(F.substring_index(body, CLOSE, 1)).alias("text"))

    return F.transform(parts, turn)


def format_chats(rows: DataFrame) -> DataFrame:
    """One row per conv_id of (conv_id, turn, role, text): segments, formatted and round_trip.

    Turns are ordered by turn, null last, then role and text; repeated rows stay
    repeated.  Null roles and texts count as empty.  ``round_trip`` says that the
    formatted text reads back as the source.  Rows with a null conv_id form one
    conversation.  An empty table gives an empty result.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    key = F.struct(F.isnull("turn").alias("last"), F.col("turn"), role.alias("role"), text.alias("text"))
    source = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(key)).alias("_rows")).select(
        "conv_id", F.transform("_rows", lambda r: F.struct(r["role"].alias("role"), r["text"].alias("text")))
        .cast(TURNS).alias("_turns"))
    plain = source.withColumn("_plain", segments(F.col("_turns"), escaped=False))
    holds = read_turns(written(F.col("_plain"))).cast(TURNS) == F.col("_turns")
    chosen = plain.withColumn("segments", F.when(holds, F.col("_plain")).otherwise(segments(F.col("_turns"), escaped=True)))
    out = chosen.withColumn("formatted", written(F.col("segments")))
    return out.withColumn("round_trip", read_turns(F.col("formatted")).cast(TURNS) == F.col("_turns")).select(
        "conv_id", "segments", "formatted", "round_trip")


def chat_digests(chats: DataFrame) -> DataFrame:
    """Read formatted chats back: digests of all turns and of the text under the loss mask."""
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    read = chats.select("conv_id", turns.alias("_turns"), F.array_join(loss, "").alias("_loss"), "formatted", "round_trip")
    return read.select(
        "conv_id", F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("_turns", ""), 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "round_trip")
