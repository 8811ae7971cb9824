"""Joins of facts to lookup tables.

Facts grow with sales; most lookups grow too (customers, products, yearly
prices). A lookup is therefore only forced into a broadcast when its size is
bounded by the business (27 markets, one row per market and year). Every
other join is left to adaptive execution, which measures both sides at run
time, broadcasts only a side under ``spark.sql.autoBroadcastJoinThreshold``
and otherwise runs a sort-merge join, splitting any partition skewed by a
hot key (a single customer may hold a third of all sales).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(
    fact: DataFrame,
    lookup: DataFrame,
    on: list[str] | str,
    how: str = "inner",
    bounded: bool = False,
) -> DataFrame:
    """Join ``fact`` to ``lookup`` on equal key columns.

    ``bounded=True`` marks a lookup whose row count cannot grow with the
    data; only then is it broadcast regardless of measured size.
    """
    keys = [on] if isinstance(on, str) else list(on)
    side = F.broadcast(lookup) if bounded else lookup
    return fact.join(side, keys, how)


def presence(lookup: DataFrame, keys: list[str], flag: str, renames: dict[str, str] | None = None) -> DataFrame:
    """The distinct keys of a lookup with a constant TRUE ``flag`` column.

    Left-joining a fact to this marks which rows have a lookup row without
    copying any other column. Keys of lookup tables are unique, so no
    de-duplication is needed.
    """
    renames = renames or {}
    cols = [F.col(renames.get(k, k)).alias(k) for k in keys]
    return lookup.select(*cols, F.lit(True).alias(flag))


def join_facts(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join two tables that both grow with sales, by sort-merge on ``on``.

    Neither side is ever broadcast, however small it looks at planning
    time. When ``left`` comes out of an aggregation on the same key (as the
    current feed rows do), it is already hash-partitioned on it and only
    ``right`` is shuffled.
    """
    return left.join(right.hint("merge"), list(on), how)
