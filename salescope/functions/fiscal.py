"""Fiscal calendar expressions.

The fiscal year runs September to August and is named by the calendar year
it ends in: 2020-09-01 belongs to FY2021. Quarters follow the same shift:
Q1 is September to November, Q2 December to February, Q3 March to May and
Q4 June to August.

All functions return native Spark expressions, so they stay inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Months added to a date so that its calendar year equals its fiscal year.
FISCAL_SHIFT_MONTHS = 4


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fiscal_year(date: Column | str) -> Column:
    """Fiscal year of a date: the calendar year of the date plus four months."""
    return F.year(F.add_months(_col(date), FISCAL_SHIFT_MONTHS)).cast("int")


def fiscal_quarter(date: Column | str) -> Column:
    """Fiscal quarter label of a date, ``'Q1'`` to ``'Q4'``."""
    return F.concat(
        F.lit("Q"), F.quarter(F.add_months(_col(date), FISCAL_SHIFT_MONTHS)).cast("string")
    )


def fiscal_year_bounds(fy: int) -> tuple[dt.date, dt.date]:
    """First day of the fiscal year and first day of the next one."""
    return dt.date(fy - 1, 9, 1), dt.date(fy, 9, 1)


def fiscal_quarter_bounds(fy: int, quarter: str) -> tuple[dt.date, dt.date]:
    """First day of a fiscal quarter and first day of the next one."""
    q = int(str(quarter).strip().upper().lstrip("Q"))
    if q not in (1, 2, 3, 4):
        raise ValueError(f"fiscal quarter must be Q1 to Q4, got {quarter!r}")
    start_month = 9 + 3 * (q - 1)  # 9, 12, 15, 18 counted from January of fy-1
    year = fy - 1 + (start_month - 1) // 12
    month = (start_month - 1) % 12 + 1
    start = dt.date(year, month, 1)
    end_month = start_month + 3
    end = dt.date(fy - 1 + (end_month - 1) // 12, (end_month - 1) % 12 + 1, 1)
    return start, end


def in_fiscal_year(date: Column | str, fy: int) -> Column:
    """Predicate for dates inside fiscal year ``fy``.

    Written as a date range rather than ``fiscal_year(date) == fy`` so that
    Parquet readers receive it as a pushed filter and skip row groups, and
    partitioned tables prune directories.
    """
    start, end = fiscal_year_bounds(fy)
    d = _col(date)
    return (d >= F.lit(start)) & (d < F.lit(end))


def in_fiscal_years(date: Column | str, years: list[int] | tuple[int, ...]) -> Column:
    """Predicate for dates inside any of the given fiscal years."""
    pred = F.lit(False)
    for fy in sorted(set(years)):
        pred = pred | in_fiscal_year(date, fy)
    return pred


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``fiscal_year(d)`` and ``fiscal_quarter(d)`` for SQL users.

    They are SQL functions, which Catalyst inlines into the calling query,
    so they cost nothing per row compared with writing the expression out.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION fiscal_year(d DATE) RETURNS INT "
        "RETURN CAST(year(add_months(d, 4)) AS INT)"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION fiscal_quarter(d DATE) RETURNS STRING "
        "RETURN concat('Q', CAST(quarter(add_months(d, 4)) AS STRING))"
    )
