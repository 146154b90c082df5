"""Ordered per-entity operators that stay balanced under skew.

A ship's messages form one ordered sequence, but a single ship may send a
third of all rows, so a window partitioned by ship alone would put that
third into one task. These operators partition the ordered work by
(entity, time slot), with slots of a few minutes, and stitch slot
boundaries together through a small table with one row per entity and
occupied slot:

* ``with_previous`` gives each row values of the row before it in the
  entity's whole sequence, even when that row lies days earlier.
* ``run_starts`` labels each row with the sort value of the row that opened
  its run (a segment, a stop), carried across slots the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipwx.functions import epoch_micros


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    day: str,
    carry: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for each carried column: its value on the previous
    row of the same keys in ``order`` (null on the first row).

    ``day`` (the slot column) must be a non-decreasing function of the first
    order column (for example ``time_slot`` of the time), so per-slot order
    agrees with the whole order. Carried
    columns should be functions of the order columns, so ties in the order
    cannot change the result.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    w = Window.partitionBy(*keys, day).orderBy(*order)
    within = df.withColumn("_seq_rn", F.row_number().over(w)).withColumns(
        {prefix + c: F.lag(c).over(w) for c in carry}
    )
    day_last = df.groupBy(*keys, day).agg(
        F.max_by(F.struct(*carry), F.struct(*order)).alias("_seq_last")
    )
    prev_day_last = day_last.select(
        *keys, day, F.lag("_seq_last").over(Window.partitionBy(*keys).orderBy(day)).alias("_seq_prev")
    )
    joined = within.join(prev_day_last, [*keys, day], "left")
    first = F.col("_seq_rn") == 1
    return joined.withColumns(
        {prefix + c: F.when(first, F.col(f"_seq_prev.{c}")).otherwise(F.col(prefix + c)) for c in carry}
    ).drop("_seq_rn", "_seq_prev")


def run_starts(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    day: str,
    opens: Column,
    value: str,
    out: str = "run_start",
) -> DataFrame:
    """Label each row with ``value`` of the latest row (itself included) where
    ``opens`` is true, in the keys' whole sequence; null before the first."""
    keys, order = list(keys), list(order)
    w = Window.partitionBy(*keys, day).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    flagged = df.withColumn("_run_open", F.when(opens, F.col(value)))
    within = flagged.withColumn("_run_in_day", F.last("_run_open", ignorenulls=True).over(w))
    day_last = flagged.groupBy(*keys, day).agg(
        F.max_by("_run_open", F.when(F.col("_run_open").isNotNull(), F.struct(*order))).alias(
            "_run_day_last"
        )
    )
    carried = day_last.select(
        *keys,
        day,
        F.last("_run_day_last", ignorenulls=True)
        .over(Window.partitionBy(*keys).orderBy(day).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_run_carried"),
    )
    return (
        within.join(carried, [*keys, day], "left")
        .withColumn(out, F.coalesce("_run_in_day", "_run_carried"))
        .drop("_run_open", "_run_in_day", "_run_carried")
    )


def time_slot(ts: Column, seconds: int = 600) -> Column:
    """Index of the ``seconds``-long time slot holding a TIMESTAMP_NTZ value."""
    width = seconds * 1_000_000
    micros = epoch_micros(ts)
    return F.call_function("div", micros - F.pmod(micros, F.lit(width)), F.lit(width))


def with_neighbours(df: DataFrame, keys: Sequence[str], order: Sequence[str], slot: str, carry: Sequence[str]) -> DataFrame:
    """Add structs ``previous`` and ``next``: the carried columns of the rows around each row.

    They are null at the ends of the keys' whole sequence. Rows are ordered
    within their slot. Only the first and last rows of slots, two for each, are
    then ordered along the whole sequence, so no step holds all rows of a key.
    """
    values, keys = F.struct(*carry), list(keys)
    inside = Window.partitionBy(*keys, slot).orderBy(*order)
    near = df.withColumns({"previous": F.lag(values).over(inside), "next": F.lead(values).over(inside)})
    inner = F.col("previous").isNotNull() & F.col("next").isNotNull()
    across = Window.partitionBy(*keys, F.when(inner, F.col(slot))).orderBy(*order)
    return near.withColumns(
        {
            "previous": F.coalesce("previous", F.lag(values).over(across)),
            "next": F.coalesce("next", F.lead(values).over(across)),
        }
    )
