"""The monthly sales and forecast feeds, and their current rows.

The feeds arrive raw: a key (month, product, customer) can be loaded more
than once, either as an exact replay or as a correction with a later
``loaded_at``. The *current* row of a key is the one with the latest
``loaded_at``; among rows sharing that instant the larger quantity wins,
a NULL quantity counting as the lowest. The stored ``fiscal_year`` is not
trusted (it is missing on some rows) and is always derived from the date.

The winner is picked with one aggregation: each version is packed into one
exact ``decimal(38,0)`` whose numeric order is the rule above (``loaded_at``
in microseconds in the high digits, then the quantity shifted to be
positive, with 0 for NULL) and the quantity with the largest one is taken
per key. A decimal buffer is updated in place, so Spark runs this as a hash aggregation on
both sides of the shuffle; ``max(struct(...))`` would give the same winner
but forces a sort of every map task's rows. Being an aggregate, it
combines duplicates map-side before the shuffle, so even a key replayed
millions of times reaches the reducer as one row per map task.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.fiscal import fiscal_year, in_fiscal_years
from salescope.sources.warehouse import Warehouse

FEED_KEY = ("date", "product_code", "customer_code")
FEED_MEASURE = {
    "fact_sales_monthly": "sold_quantity",
    "fact_forecast_monthly": "forecast_quantity",
}
#: Columns that must be present on every feed row; rows lacking one go to quarantine.
REQUIRED = ("date", "product_code", "customer_code", "loaded_at")


def _required_present() -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in REQUIRED])


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw feed rows into usable rows and rows missing a required column."""
    ok = _required_present()
    return raw.where(ok), raw.where(~ok)


#: Constants of the packed version: quantities (bigint) are shifted by
#: 2**63 + 1 into 1 .. 2**64, below the 10**20 that separates them from the
#: load time. Any Spark timestamp (years 1 to 9999) is under 3e17
#: microseconds from the epoch, so a packed value stays under 1e38.
_QTY_SPAN = Decimal(10**20)
_QTY_SHIFT = Decimal(2**63 + 1)


def _exact(value: Decimal | int) -> Column:
    return F.lit(Decimal(value)).cast("decimal(38,0)")


def pack_version(loaded_at: Column, quantity: Column) -> Column:
    """One decimal(38,0) ordered by ``loaded_at``, then by ``quantity``
    with NULL lowest; exact and reversible with :func:`unpack_version`."""
    low = F.coalesce(quantity.cast("decimal(38,0)") + _exact(_QTY_SHIFT), _exact(0))
    return (F.unix_micros(loaded_at).cast("decimal(38,0)") * _exact(_QTY_SPAN) + low).cast("decimal(38,0)")


def unpack_version(packed: Column) -> tuple[Column, Column]:
    """The ``(loaded_at, quantity)`` columns packed by :func:`pack_version`."""
    low = F.pmod(packed, _exact(_QTY_SPAN))
    micros = ((packed - low) / _exact(_QTY_SPAN)).cast("bigint")
    quantity = F.when(low == 0, F.lit(None)).otherwise(low - _exact(_QTY_SHIFT)).cast("bigint")
    return F.timestamp_micros(micros), quantity


def latest_per_key(rows: DataFrame, measure: str) -> DataFrame:
    """One row per feed key holding the winning quantity and its ``loaded_at``.

    Output columns: date, fiscal_year, product_code, customer_code, <measure>, loaded_at.
    """
    # The winner's load time is the latest one, so only the order of versions needs packed numbers; none is unpacked.
    version = pack_version(F.col("loaded_at"), F.col(measure))
    won = rows.groupBy(*FEED_KEY).agg(F.max_by(measure, version).alias(measure), F.max("loaded_at").alias("loaded_at"))
    return won.select("date", fiscal_year("date").alias("fiscal_year"), "product_code", "customer_code", F.col(measure).cast("bigint").alias(measure), "loaded_at")


def raw_feed(wh: Warehouse, table: str, years: list[int] | None = None) -> DataFrame:
    """Raw feed rows, optionally limited to some fiscal years.

    The year limit is a date range, which Parquet receives as a pushed filter.
    Every version of a key shares its date, so limiting before picking the
    current row gives the same rows as limiting after.
    """
    df = wh.table(table)
    if years:
        df = df.where(in_fiscal_years("date", years))
    return df


def current_rows(wh: Warehouse, table: str, years: list[int] | None = None) -> DataFrame:
    """Current rows of a feed (see module docstring); rows missing a key are skipped."""
    valid, _ = split_quarantine(raw_feed(wh, table, years))
    return latest_per_key(valid, FEED_MEASURE[table])


def current_sales(wh: Warehouse, years: list[int] | None = None) -> DataFrame:
    """Current sales: date, fiscal_year, product_code, customer_code, sold_quantity, loaded_at."""
    return current_rows(wh, "fact_sales_monthly", years)


def current_forecasts(wh: Warehouse, years: list[int] | None = None) -> DataFrame:
    """Current forecasts: date, fiscal_year, product_code, customer_code, forecast_quantity, loaded_at."""
    return current_rows(wh, "fact_forecast_monthly", years)


def current_fiscal_years(wh: Warehouse, table: str) -> list[int]:
    """The fiscal years that hold at least one current row of a feed, ascending.

    Every version of a key shares its date, so these are the years of the
    usable raw rows. Reading them needs only the key columns and a map-side
    distinct of a few dozen values, never the shuffle that picks current rows.
    """
    valid, _ = split_quarantine(raw_feed(wh, table))
    return fiscal_years_of(valid)


def fiscal_years_of(rows: DataFrame) -> list[int]:
    """The fiscal years of the ``date`` column of ``rows``, ascending.

    A map-side distinct of a few dozen values: each task sends at most one
    row per year, so this never shuffles the rows themselves. Jobs that
    rewrite touched years call it on raw batch rows rather than on the
    per-key winners, whose years are the same but cost a key shuffle.
    """
    years = rows.select(fiscal_year("date").alias("fiscal_year")).distinct()
    return sorted(int(r[0]) for r in years.collect())
