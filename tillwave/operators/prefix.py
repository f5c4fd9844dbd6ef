"""Running folds per key in arrival order, spread over many tasks.

A running value per key (a running sum, the latest non-null state, the
greatest time seen so far) is a window function
``partitionBy(key).orderBy(order)``.  Written that way, every key is one
task, and a hot key holding a third of the input becomes one task holding a
third of the input.

:func:`running_fold` computes the same result in two phases.  The ordered
rows of a key are cut into consecutive buckets (for instance the minute of
the record time, or a range of offsets), so that every bucket sorts wholly
before the next:

1. inside each (key, bucket) the window runs over that bucket's rows only;
2. one row per (key, bucket) with the bucket's total is folded over earlier
   buckets of the key (a far smaller window) and joined back as the carry-in;
3. the two are combined: ``carry + in`` for sums, ``greatest`` for maxima,
   ``coalesce(in, carry)`` for the latest non-null value.

All three kinds are associative, so the answer equals the single-window one
exactly, while the heavy window is partitioned by (key, bucket).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("sum", "max", "last")


@dataclass(frozen=True)
class Fold:
    """One running value: ``name`` = fold ``kind`` of ``value`` over the key's rows."""

    name: str
    kind: str
    value: Column

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown fold kind {self.kind!r}")


def running_fold(df: DataFrame, keys: list[str], order: list[Column], bucket: Column,
                 folds: list[Fold], *, inclusive: bool = True) -> DataFrame:
    """Add one column per fold with its running value in ``order`` per key.

    ``inclusive`` folds over the rows up to and including the current one;
    otherwise over the strictly earlier rows (null for a key's first row).
    ``bucket`` must be non-decreasing along ``order`` within a key, and
    ``order`` must be unique within a key.  Keys must be non-null.
    """
    b = "_fold_bucket"
    base = df.withColumn(b, bucket)
    for f in folds:
        base = base.withColumn(f"_fold_v_{f.name}", f.value)

    upper = Window.currentRow if inclusive else -1
    w_in = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, upper)
    with_in = base
    for f in folds:
        v = F.col(f"_fold_v_{f.name}")
        if f.kind == "sum":
            agg = F.sum(v)
        elif f.kind == "max":
            agg = F.max(v)
        else:
            agg = F.last(v, ignorenulls=True)
        with_in = with_in.withColumn(f"_fold_in_{f.name}", agg.over(w_in))

    # Bucket totals are read off each bucket's last row of the windowed rows:
    # they are already partitioned by (key, bucket), so no further exchange
    # is needed, and the scan and shuffle upstream of the window are shared
    # with the join below instead of running twice.
    order_key = F.struct(*order)
    last_row = F.max_by(F.struct(*[F.col(f"_fold_in_{f.name}").alias(f"i_{f.name}") for f in folds],
                                 *[F.col(f"_fold_v_{f.name}").alias(f"v_{f.name}") for f in folds]), order_key)
    last = with_in.groupBy(*keys, b).agg(last_row.alias("_fold_last"))
    totals_cols = [F.col(k) for k in keys] + [F.col(b)]
    for f in folds:
        i, v = F.col(f"_fold_last.i_{f.name}"), F.col(f"_fold_last.v_{f.name}")
        if inclusive:
            t = i
        elif f.kind == "sum":
            t = F.when(i.isNull() & v.isNull(), F.lit(None)).otherwise(F.coalesce(i, F.lit(0)) + F.coalesce(v, F.lit(0)))
        elif f.kind == "max":
            t = F.greatest(i, v)
        else:
            t = F.coalesce(v, i)
        totals_cols.append(t.alias(f"_fold_t_{f.name}"))
    totals = last.select(*totals_cols)

    w_carry = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [F.col(k) for k in keys] + [F.col(b)]
    for f in folds:
        t = F.col(f"_fold_t_{f.name}")
        if f.kind == "sum":
            agg = F.sum(t)
        elif f.kind == "max":
            agg = F.max(t)
        else:
            agg = F.last(t, ignorenulls=True)
        carry_cols.append(agg.over(w_carry).alias(f"_fold_c_{f.name}"))
    carry = totals.select(*carry_cols)

    joined = with_in.join(carry, on=[*keys, b], how="left")
    out = joined
    for f in folds:
        i, c = F.col(f"_fold_in_{f.name}"), F.col(f"_fold_c_{f.name}")
        if f.kind == "sum":
            value = F.when(i.isNull() & c.isNull(), F.lit(None)).otherwise(
                F.coalesce(i, F.lit(0)) + F.coalesce(c, F.lit(0)))
        elif f.kind == "max":
            value = F.greatest(i, c)
        else:
            value = F.coalesce(i, c)
        out = out.withColumn(f.name, value)
    drop = [b] + [f"_fold_{p}_{f.name}" for f in folds for p in ("v", "in", "c")]
    return out.drop(*drop)


def time_bucket(ts: Column, seconds: int) -> Column:
    """Consecutive buckets of ``seconds`` of a time column (non-decreasing in time)."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000))


def offset_bucket(offset: Column, size: int) -> Column:
    """Consecutive ranges of ``size`` offsets."""
    return F.floor(offset / F.lit(size))
