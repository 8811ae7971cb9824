"""Forecast error and accuracy measures.

For a group of actual-versus-forecast rows, with ``e`` the forecast minus
the sold quantity of one row and ``T`` the group's total forecast:

* ``net_error`` = sum of e (positive means over-forecast);
* ``abs_error`` = sum of |e|, row by row; ``abs_net_error`` = |sum of e|;
* percentages divide by ``T`` (the forecast, not the actuals) and are NULL
  when ``T`` is 0;
* ``forecast_accuracy_pct`` = 0 when the absolute error percentage exceeds
  100, else 100 minus it; NULL when ``T`` is 0.

Every measure is a plain sum, so Spark combines rows map-side before the
shuffle and a customer holding a large share of the rows costs nothing
extra.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def error_sums() -> list[Column]:
    """Aggregates for ``groupBy(...).agg(*error_sums())``."""
    e = F.col("forecast_quantity") - F.col("sold_quantity")
    return [
        F.sum("sold_quantity").cast("bigint").alias("sold_quantity"),
        F.sum("forecast_quantity").cast("bigint").alias("forecast_quantity"),
        F.sum(e).cast("bigint").alias("net_error"),
        F.sum(F.abs(e)).cast("bigint").alias("abs_error"),
    ]


def pct_of_forecast(amount: Column, total_forecast: Column) -> Column:
    """``amount / T * 100`` as a double; NULL when ``T`` is 0 or NULL."""
    return F.when(total_forecast != 0, amount.cast("double") / total_forecast.cast("double") * 100)


def accuracy_guarded_by(guard_pct: Column, abs_error_pct: Column) -> Column:
    """``IF(guard > 100, 0, 100 - abs_error_pct)``; a NULL guard takes the second branch."""
    return F.when(guard_pct > 100, F.lit(0.0)).otherwise(F.lit(100.0) - abs_error_pct)


def clamped_accuracy(abs_error_pct: Column) -> Column:
    """0 when the error percentage exceeds 100, else 100 minus it; NULL stays NULL."""
    return accuracy_guarded_by(abs_error_pct, abs_error_pct)
