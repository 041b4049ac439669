"""Declared scores and their reconciliation with the rebuilt sets.

Both arrays sit on the match row, so the check is a projection: no join and
no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtflow.functions.text import SPACE_CLASS

_PARENS_AT_ENDS = r"^[()]+|[()]+$"


def declared_set_array(score: Column, winner: Column) -> Column:
    """Winner-first score text -> array of (games_p1, games_p2, parsed) in player order.

    Tokens are separated by runs of white space; a token needs exactly one
    ``-``.  The right part is cut at its first ``(`` and parentheses are
    stripped from both ends of both parts (``7-6(4)`` gives 7 and 6).
    """
    tokens = F.filter(F.split(score, f"{SPACE_CLASS}+"), lambda t: t != "")
    kept = F.filter(tokens, lambda t: F.size(F.split(t, "-", -1)) == 2)

    def parse(t: Column) -> Column:
        left = F.regexp_replace(F.split(t, "-", -1)[0], _PARENS_AT_ENDS, "")
        right = F.regexp_replace(F.substring_index(F.split(t, "-", -1)[1], "(", 1),
                                 _PARENS_AT_ENDS, "")
        a, b = left.try_cast("int"), right.try_cast("int")
        ok = a.isNotNull() & b.isNotNull()
        p1 = F.when(ok, F.when(winner == 2, b).otherwise(a))
        p2 = F.when(ok, F.when(winner == 2, a).otherwise(b))
        return F.struct(p1.alias("games_p1"), p2.alias("games_p2"), ok.alias("parsed"))

    return F.transform(kept, parse)


def with_declared_sets(matches: DataFrame) -> DataFrame:
    return matches.withColumn("_declared", declared_set_array(F.col("expected_score"),
                                                              F.col("match_winner")))


def declared_set_rows(matches: DataFrame) -> DataFrame:
    d = with_declared_sets(matches)
    return d.select("source_row", F.posexplode("_declared").alias("_i", "s")).select(
        "source_row", (F.col("_i") + 1).cast("int").alias("set_no"),
        F.col("s.games_p1").alias("games_p1"), F.col("s.games_p2").alias("games_p2"),
        F.col("s.parsed").alias("parsed"))


def with_reconcile_status(folded: DataFrame) -> DataFrame:
    """``status`` and ``bad_set`` from ``_sets`` (rebuilt) and ``_declared``.

    The first rule that applies: blank score -> pass; an unparsed declared
    set -> parse_error; different set counts -> count_mismatch; the first set
    whose pair differs -> set_mismatch at that set; otherwise pass.
    """
    rebuilt = F.col("_sets")
    declared = F.col("_declared")
    same_pair = F.zip_with(rebuilt, declared, lambda r, d: (r["g1"] == d["games_p1"])
                           & (r["g2"] == d["games_p2"]))
    first_bad = F.array_position(same_pair, False).cast("int")
    status = (F.when(F.col("expected_score") == "", F.lit("pass"))
              .when(F.exists(declared, lambda d: ~d["parsed"]), F.lit("parse_error"))
              .when(F.size(rebuilt) != F.size(declared), F.lit("count_mismatch"))
              .when(first_bad > 0, F.lit("set_mismatch"))
              .otherwise(F.lit("pass")))
    return folded.withColumn("status", status).withColumn(
        "bad_set", F.when(F.col("status") == "set_mismatch", first_bad))
