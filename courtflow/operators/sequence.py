"""Skew-safe running aggregates over an ordered sequence inside a key.

A window partitioned by the key alone sends a whole key to one task; one hot
key (a match replayed many times) would then bound the job.  These helpers cut
each key's sequence into chunks of ``chunk_size`` consecutive order values,
compute the running aggregate inside each chunk (bounded work per task) and
add the carry from earlier chunks, which is a running aggregate over one small
summary row per chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtflow.session import cut_lineage

_COMBINE = {
    "sum": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)),
    "min": lambda a, b: F.least(a, b),
    "max": lambda a, b: F.greatest(a, b),
}
_AGG = {"sum": F.sum, "min": F.min, "max": F.max}


def chunk_of(order_col: str, chunk_size: float) -> Column:
    return F.floor(F.col(order_col) / F.lit(chunk_size)).cast("long")


def _running(df: DataFrame, key: list[str], order: list[Column], values: dict[str, Column],
             kind: str, inclusive: bool, reverse: bool, chunk_col: str) -> DataFrame:
    agg = _AGG[kind]
    order_by = [o.desc() for o in order] if reverse else [o.asc() for o in order]
    end = Window.currentRow if inclusive else -1
    local_w = (Window.partitionBy(*key, chunk_col).orderBy(*order_by)
               .rowsBetween(Window.unboundedPreceding, end))
    local = df.select("*", *[agg(expr).over(local_w).alias(f"_loc_{name}")
                             for name, expr in values.items()])
    summary = df.groupBy(*key, chunk_col).agg(*[agg(expr).alias(f"_tot_{name}")
                                                for name, expr in values.items()])
    chunk_order = F.col(chunk_col).desc() if reverse else F.col(chunk_col).asc()
    carry_w = (Window.partitionBy(*key).orderBy(chunk_order)
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.select(*key, chunk_col, *[agg(f"_tot_{name}").over(carry_w).alias(f"_car_{name}")
                                              for name in values])
    joined = local.join(carry, [*key, chunk_col])
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[_COMBINE[kind](F.col(f"_car_{name}"), F.col(f"_loc_{name}")).alias(name)
          for name in values])
    return out


def running_sums(df: DataFrame, key: str | list[str], order_col: str, values: dict[str, Column],
                 inclusive: bool = True, chunk_size: float = 4096,
                 tiebreak: list[str] | None = None) -> DataFrame:
    """Add running sums of ``values`` along ``order_col`` (then ``tiebreak``) within ``key``."""
    key = [key] if isinstance(key, str) else list(key)
    chunk_col = "_chunk"
    base = df.withColumn(chunk_col, chunk_of(order_col, chunk_size))
    order = [F.col(order_col)] + [F.col(c) for c in (tiebreak or [])]
    out = _running(base, key, order, values, "sum", inclusive, False, chunk_col)
    return out.drop(chunk_col)


def running_extreme(df: DataFrame, key: str | list[str], order_col: str, value: Column,
                    kind: str, name: str, inclusive: bool = True, reverse: bool = False,
                    chunk_size: int = 4096) -> DataFrame:
    """Running min or max of ``value`` along ``order_col`` (backwards when ``reverse``)."""
    key = [key] if isinstance(key, str) else list(key)
    chunk_col = "_chunk"
    base = df.withColumn(chunk_col, chunk_of(order_col, chunk_size))
    out = _running(base, key, [F.col(order_col)], {name: value}, kind, inclusive, reverse, chunk_col)
    return out.drop(chunk_col)


def row_ordinals(df: DataFrame, key: str | list[str], order_cols: list[str], name: str,
                 chunk_size: int = 4096) -> DataFrame:
    """0-based position of each row in its key, ordered by ``order_cols`` (first must be numeric)."""
    out = running_sums(df, key, order_cols[0], {name: F.lit(1)}, inclusive=True,
                       chunk_size=chunk_size, tiebreak=order_cols[1:])
    return out.withColumn(name, (F.col(name) - 1).cast("long"))


def global_positions(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """0-based position of every row in the total order ``order`` (must be a total order).

    A distributed zip-with-index: a range-partitioned sort, stored once with
    each row's partition and place in it, one count per partition and a running
    sum over those counts (one tiny row per partition, broadcast).  No window
    without a partition key, so no single task sees all rows.
    """
    # The generated id holds the partition above 33 bits that count its rows.
    placed = cut_lineage(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()))
    indexed = placed.withColumn("_part", F.shiftright("_id", 33))
    counts = indexed.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.select("_part", F.coalesce(
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    return (indexed.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)))
            .drop("_part", "_id", "_offset"))


def ranks_within(df: DataFrame, key: str, order: list[str], name: str) -> DataFrame:
    """1-based position of every row within its key, by a total order of the columns ``order``.

    The table is sorted by key and order in ranges, so a key with very many rows takes
    several tasks.  A row's rank is its place in its task, plus the rows that the key
    has in earlier ones, which is one small row for each key and task.
    """
    placed = cut_lineage(df.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
                         .withColumn("_id", F.monotonically_increasing_id()))
    placed = placed.withColumn("_part", F.shiftright("_id", 33))
    parts = placed.groupBy(key, "_part").agg(F.count("*").alias("_rows"), F.min("_id").alias("_first"))
    earlier = F.coalesce(F.sum("_rows").over(Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (placed.join(parts.withColumn("_earlier", earlier).drop("_rows"), [key, "_part"])
            .withColumn(name, F.col("_id") - F.col("_first") + F.col("_earlier") + 1).select(*df.columns, name))


def latest_before(left: DataFrame, right: DataFrame, key: str, time: str, ties: list[str], columns: list[str], bucket: str = "1 hour") -> DataFrame:
    """As-of join: each row of ``left`` with the row of ``right`` that has the latest ``time`` strictly before its own.

    Both have the columns ``key`` and ``time`` (a timestamp).  Of right rows at the
    same time, the one with the largest ``ties`` counts; its ``columns`` are added as
    one struct, ``found``, null where nothing came before.

    Rows meet in buckets of time, so that a key with very many rows takes many tasks.
    Within a bucket a running maximum finds the latest row.  Where the bucket has none
    yet, the last row of an earlier one is carried on, one small row for each bucket.
    """
    slot = F.window(time, bucket)["start"]
    value = F.struct(time, *ties, *[c for c in columns if c not in (time, *ties)])
    marked = (left.select(key, slot.alias("_slot"), F.col(time).alias("_time"), F.lit(0).alias("_side"), F.struct(*left.columns).alias("_row"),
                          F.lit(None).cast(right.select(value.alias("v")).schema["v"].dataType).alias("_value"))
              .unionByName(right.select(key, slot.alias("_slot"), F.col(time).alias("_time"), F.lit(1).alias("_side"),
                                        F.lit(None).cast(left.select(F.struct(*left.columns).alias("r")).schema["r"].dataType).alias("_row"),
                                        value.alias("_value"))))
    # Left rows come first at equal times, so they only see what is strictly earlier.
    inside = Window.partitionBy(key, "_slot").orderBy("_time", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = marked.withColumn("_found", F.max("_value").over(inside)).where("_side = 0")
    slots = marked.groupBy(key, "_slot").agg(F.max("_value").alias("_last"))
    carried = slots.select(key, "_slot", F.max("_last").over(
        Window.partitionBy(key).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"))
    return seen.join(carried, [key, "_slot"]).select("_row.*", F.coalesce("_found", "_carried").alias("found"))


def top_n_per_key(df: DataFrame, key: str, order_col: str, tiebreak: list[str], n: int,
                  name: str = "_top_rank", chunk_size: int = 4096) -> DataFrame:
    """Rows among the ``n`` largest (order_col, *tiebreak) of each key, with their 1-based rank.

    Chunks of ``order_col`` are counted first; only chunks with fewer than
    ``n`` rows after them can hold a top row, so the final per-key ranking
    sees at most one chunk plus ``n`` rows per key.
    """
    chunk = "_chunk"
    base = df.withColumn(chunk, chunk_of(order_col, chunk_size))
    per_chunk = base.groupBy(key, chunk).agg(F.count("*").alias("_cnt"))
    after = per_chunk.select(key, chunk, F.coalesce(F.sum("_cnt").over(
        Window.partitionBy(key).orderBy(F.col(chunk).desc())
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_after"))
    cand = base.join(after.where(F.col("_after") < n).select(key, chunk), [key, chunk])
    w = Window.partitionBy(key).orderBy(F.col(order_col).desc(), *[F.col(c).desc() for c in tiebreak])
    return (cand.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n).drop(chunk))


def trailing_mean(df: DataFrame, key: str, ordinal: str, values: dict[str, str], width: int,
                  chunk_size: int = 4096) -> DataFrame:
    """Mean of each value over the row and up to ``width - 1`` rows before it in ``ordinal``.

    ``ordinal`` must number the rows of a key 0, 1, 2, ...  Rows are cut into
    chunks of ``chunk_size`` ordinals; the last ``width - 1`` rows of each
    chunk are copied into the next chunk as context, so each window frame is
    computed inside one bounded chunk.
    """
    halo = width - 1
    own = df.withColumn("_chunk", F.floor(F.col(ordinal) / chunk_size)).withColumn("_ctx", F.lit(False))
    ctx = (own.where(F.pmod(F.col(ordinal), F.lit(chunk_size)) >= chunk_size - halo)
           .withColumn("_chunk", F.col("_chunk") + 1).withColumn("_ctx", F.lit(True)))
    both = own.unionByName(ctx)
    w = Window.partitionBy(key, "_chunk").orderBy(ordinal).rowsBetween(-halo, Window.currentRow)
    out = both.select("*", *[F.avg(src).over(w).alias(dst) for dst, src in values.items()])
    return out.where(~F.col("_ctx")).drop("_chunk", "_ctx")


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Hint a broadcast only after checking the row count; otherwise let the planner choose."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
