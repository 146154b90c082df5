"""Nearest-in-time as-of join.

Each left row (a message) takes the right row (an observation) with equal
keys (the cell) whose time is nearest to its own; on equal distance the
earlier right row wins; there is no tolerance, so a weeks-old observation
still matches; left rows without a candidate keep null right columns.

Plan. The right side is small and sparse in time (hourly weather), the left
side huge and skewed (one busy cell may hold a third of all messages), so all
ordered work happens on the right side:

1. Per key, ``lag``/``lead`` give each right row the half-open time interval
   it owns: ``(prev + t) / 2 < x <= (t + next) / 2``, open-ended for the
   first and last rows. Intervals tile the time line, so exactly one matches.
2. The left side names the buckets (key and hour) in which it has rows at all.
   Each of these gets the right rows that can be nearest to a time in it: those
   inside, the last one before and the first one after, where their intervals
   reach into it. However long a gap, or far off a wrong time, no other bucket
   costs a row.
3. Left rows equi-join on (keys, bucket) with the interval test as a residual
   condition. This finds the time of their right row; a second equi-join on
   (keys, time) adds its values. So values are held once, not once per bucket.

The left side is never sorted or windowed; a hot key spreads over as many
join partitions as it has buckets. The right side is broadcast when its
counted size is small; otherwise the joins shuffle and adaptive execution
splits skewed partitions. Doubled times keep midpoints exact in integer
microseconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipwx.functions import epoch_micros
from shipwx.store import ensure_checkpoint_dir

_LONG_MIN = -(2**63)
_LONG_MAX = 2**63 - 1
#: How many times as long as the right side a table of keys and times may be to be broadcast with it.
_TIMES_PER_ROW = 8


def floor_div(a: Column, b: int) -> Column:
    """Integer division rounding toward minus infinity."""
    return F.call_function("div", a - F.pmod(a, F.lit(b)), F.lit(b))


def bucketed_intervals(
    right: DataFrame, occupied: DataFrame, keys: Sequence[str], right_time: str, width: int
) -> DataFrame:
    """For each row (keys, ``_bucket``) of ``occupied``, the right rows that can be nearest
    to a time in that bucket of ``width`` microseconds, as struct ``_right``, each with the
    doubled bounds ``_lo2`` and ``_hi2`` of the interval it owns.

    One ordered pass per key finds them: every bucket puts a mark where it
    begins and one where it ends among the right rows. All rows of a key are
    right rows and buckets, never left rows.
    """
    by_time = Window.partitionBy(*keys).orderBy("_t")
    t = F.col("_t")
    values = [c for c in right.columns if c not in keys]
    owned = right.where(F.col(right_time).isNotNull()).withColumn("_t", epoch_micros(F.col(right_time))).select(
        *keys,
        "_t",
        F.struct(
            F.coalesce(F.lag("_t").over(by_time) + t, F.lit(_LONG_MIN)).alias("_lo2"),
            F.coalesce(t + F.lead("_t").over(by_time), F.lit(_LONG_MAX)).alias("_hi2"),
            F.struct(*values).alias("_right"),
        ).alias("_own"),
    )
    marks = occupied.select(
        *keys, "_bucket", F.explode(F.array(F.lit(0), F.lit(1))).alias("_ends")
    ).withColumn("_t", (F.col("_bucket") + F.col("_ends")) * F.lit(width))
    line = owned.unionByName(marks, allowMissingColumns=True)
    # At equal times a mark precedes the right row, which lies in the bucket that begins there.
    is_row = F.col("_own").isNotNull()
    forth = Window.partitionBy(*keys).orderBy("_t", is_row).rowsBetween(Window.unboundedPreceding, 0)
    back = Window.partitionBy(*keys).orderBy(F.desc("_t"), F.desc(is_row)).rowsBetween(Window.unboundedPreceding, 0)
    begun = F.last(F.when(F.col("_ends") == 0, F.col("_bucket")), ignorenulls=True).over(forth)
    own_bucket = floor_div(t, width)
    return (
        line.withColumns(
            {
                "_before": F.last("_own", ignorenulls=True).over(forth),
                "_begun": begun,
                "_after": F.last("_own", ignorenulls=True).over(back),
            }
        )
        .select(
            *keys,
            F.when(is_row, own_bucket).otherwise(F.col("_bucket")).alias("_bucket"),
            F.when(is_row, F.when(F.col("_begun") == own_bucket, F.col("_own")))
            .when(F.col("_ends") == 0, F.col("_before"))
            .otherwise(F.col("_after"))
            .alias("_found"),
        )
        .where("_found IS NOT NULL")
        .select(*keys, "_bucket", "_found.*")
        # The rows just outside are left out unless their interval reaches into the bucket.
        .where((F.col("_lo2") < (F.col("_bucket") + 1) * (2 * width)) & (F.col("_hi2") >= F.col("_bucket") * (2 * width)))
    )


def nearest_asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    bucket_seconds: int = 3600,
    broadcast_max_rows: int | None = 250_000,
    times: DataFrame | None = None,
    rebalance_by: Sequence[str] = (),
) -> DataFrame:
    """Left-join each left row to the right row of equal keys nearest in time.

    ``right`` must hold at most one row per (keys, right_time); its columns
    other than the keys are appended (``right_time`` included, under its own
    name). Left rows with a null key or time get null right columns. Left
    columns must not share names with right columns other than the keys.

    The left side is read twice: its keys and times alone to list the buckets
    it occupies, then whole for the join. Where the left side is costly to
    compute, ``times`` names a cheaper table that holds at least its keys and
    times. The right side (some hundred bytes a row) is checkpointed, counted,
    and broadcast up to ``broadcast_max_rows`` rows, beside a table of the times
    that can be nearest in each bucket, which may have several times as many.
    This leaves the left side where it is; above that the joins shuffle.
    ``None`` leaves the choice to the planner.

    With ``rebalance_by``, rows of equal values in these left columns come out
    together, in partitions of even size, ready to be stored by them. When the
    right side is broadcast, left rows are moved before the join, while they
    are still narrow.
    """
    keys = list(keys)
    width = bucket_seconds * 1_000_000

    def bucketed(rows: DataFrame) -> DataFrame:
        timed = rows.withColumn("_lt", epoch_micros(F.col(left_time)))
        return timed.withColumn("_bucket", floor_div(F.col("_lt"), width))

    known = F.col("_bucket").isNotNull()
    for k in keys:
        known = known & F.col(k).isNotNull()
    occupied = bucketed(left if times is None else times).where(known).select(*keys, "_bucket").distinct()
    ensure_checkpoint_dir(left.sparkSession)
    right = right.checkpoint()
    found = bucketed_intervals(right.select(*keys, right_time), occupied, keys, right_time, width).checkpoint()
    small = (
        broadcast_max_rows is not None
        and right.count() <= broadcast_max_rows
        and found.count() <= _TIMES_PER_ROW * broadcast_max_rows
    )
    nearest = found.select(
        *[F.col(k).alias(f"_n_{k}") for k in [*keys, "_bucket"]], "_lo2", "_hi2", F.col(f"_right.{right_time}").alias("_at")
    )
    added = [c for c in right.columns if c not in keys]
    values = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[F.col(c).alias(f"_r_{c}") for c in added])
    moved = rebalance_by and small
    probe = bucketed(left.hint("rebalance", *rebalance_by) if moved else left)
    lt2 = F.col("_lt") * 2
    in_bucket = [F.col(k) == F.col(f"_n_{k}") for k in [*keys, "_bucket"]]
    same_row = [F.col(k) == F.col(f"_r_{k}") for k in keys] + [F.col("_at") == F.col(f"_r_{right_time}")]
    joined = (
        probe.join(F.broadcast(nearest) if small else nearest, [*in_bucket, F.col("_lo2") < lt2, lt2 <= F.col("_hi2")], "left")
        .join(F.broadcast(values) if small else values, same_row, "left")
        .select(*left.columns, *[F.col(f"_r_{c}").alias(c) for c in added])
    )
    return joined.hint("rebalance", *rebalance_by) if rebalance_by and not moved else joined
