"""Rankings, top-k and shares.

All of these run after an aggregation, on one row per group, so their
input is already small relative to the facts. Still, none of them funnels
rows through a single task:

* top-k is ``orderBy(...).limit(n)``, which Spark runs as a per-partition
  top-k followed by a merge of at most ``n`` rows per partition;
* a rank filter (``dense_rank() <= n``) lets Spark insert a group limit
  before the shuffle, so each partition sends at most the top ranks;
* a share of a total joins each row to its group's total, computed by an
  aggregation, instead of a window over one unpartitioned frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.money import pct


def top_k(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order``; ties must be broken by ``order``."""
    return df.orderBy(*order).limit(n)


def dense_rank_top(
    df: DataFrame, group: list[str], value: str, n: int, rank_name: str
) -> DataFrame:
    """Rows whose dense rank by ``value`` (descending, NULL last) within
    ``group`` is at most ``n``. Ties share a rank and no rank is skipped,
    so a group can return more than ``n`` rows."""
    w = Window.partitionBy(*group).orderBy(F.col(value).desc_nulls_last())
    ranked = df.withColumn(rank_name, F.dense_rank().over(w).cast("int"))
    return ranked.where(F.col(rank_name) <= n)


def _null_safe_join(df: DataFrame, totals: DataFrame, group: list[str]) -> DataFrame:
    cond = None
    for g in group:
        c = df[g].eqNullSafe(totals[f"_total_{g}"])
        cond = c if cond is None else cond & c
    joined = df.join(totals, cond, "left")
    return joined.drop(*[f"_total_{g}" for g in group])


def share_of_group(
    df: DataFrame, group: list[str], value: str, out: str, total_name: str = "_group_total"
) -> DataFrame:
    """Add ``out = value * 100 / sum(value) over group`` as a double.

    NULL group values form their own group. NULL when the group total is 0
    or NULL.

    ``df`` feeds both the totals and the join, but both branches start from
    the same shuffle, which adaptive execution runs once and reuses; the
    facts behind ``df`` are read once. A join is used rather than a window
    partitioned by ``group`` so that a group with very many rows is never
    held by one task.
    """
    totals = df.groupBy(*group).agg(F.sum(value).alias(total_name))
    totals = totals.select(*[F.col(g).alias(f"_total_{g}") for g in group], total_name)
    joined = _null_safe_join(df, totals, group)
    return joined.withColumn(out, pct(F.col(value), F.col(total_name))).drop(total_name)


def share_of_total(df: DataFrame, value: str, out: str, total_name: str = "_grand_total") -> DataFrame:
    """Add ``out = value * 100 / sum(value)`` over all rows, as a double.

    The grand total is a one-row aggregate, broadcast to every partition by
    an equi-join on a constant key; no window over an unpartitioned frame
    is needed.
    """
    total = df.agg(F.sum(value).alias(total_name)).withColumn("_one", F.lit(1))
    joined = df.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one", "left").drop("_one")
    return joined.withColumn(out, pct(F.col(value), F.col(total_name))).drop(total_name)
