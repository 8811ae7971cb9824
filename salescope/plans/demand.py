"""A demand forecast fitted on past sales, and ranges for the planners' forecasts.

Each product and customer has a *level*: the units of the last twelve
months, divided by what a seasonal index says of the months since its first
sale. The forecast of a month is the level times the month's index, times a
*return rate* that depends on how many months ago the pair last sold: most
pairs that stop never come back. Index and rates are a dozen numbers each.
The rates come from a forecast of the same kind made one year earlier,
whose outcome is known by now.

Everything is one aggregation per product and customer; only the two dozen
numbers of the model reach the driver.

``forecast_ranges`` learns from a year of forecasts how far sales miss them.
Small forecasts miss by a larger part than big ones, so misses are learned
for each order of magnitude.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators.lookup import join_facts
from salescope.plans.forecast import combine_actuals_forecasts
from salescope.sources.feeds import FEED_KEY, current_forecasts, current_sales, latest_per_key, split_quarantine
from salescope.sources.tables import snapshot
from salescope.sources.warehouse import open_warehouse

PAIR = ("product_code", "customer_code")
#: Months that a forecast covers, and years of sales that it is made from.
HORIZON, SEASON_YEARS = 4, 3


def _month(date: Column | str) -> Column:
    """Months since year 0."""
    return F.year(date) * 12 + F.month(date) - 1


def _months(date: dt.date) -> int:
    return date.year * 12 + date.month - 1


@dataclass(frozen=True)
class DemandModel:
    """``season``: an index for each month from January on, 1 on average. ``returns``: a rate for each number of months without sales."""

    season: tuple[float, ...]
    returns: tuple[float, ...]


def pair_levels(sales: DataFrame, cutoff: int, season: tuple[float, ...]) -> DataFrame:
    """``level`` and ``gap`` (months since the last sale) of every pair with a row in the 12 months before ``cutoff``."""
    # What the index says of the last 1, 2, ... 12 months together.
    expected = list(accumulate(season[(cutoff - k) % 12] for k in range(1, 13)))
    recent = F.col("month") >= cutoff - 12
    pairs = sales.where(F.col("month") < cutoff).groupBy(*PAIR).agg(
        F.sum(F.when(recent, F.col("units"))).alias("units"), F.min("month").alias("first"), F.max("month").alias("last")
    )
    known = F.element_at(F.array(*map(F.lit, expected)), F.least(F.lit(12), cutoff - F.col("first")).cast("int"))
    level = F.greatest(F.col("units") / known, F.lit(0.0))
    return pairs.where(F.col("last") >= cutoff - 12).select(*PAIR, level.alias("level"), (cutoff - 1 - F.col("last")).alias("gap"))


def fit_demand(sales: DataFrame, cutoff: int) -> DemandModel:
    """Fit a model on the sales rows (the pair, ``month`` and ``units``) of some whole years before month ``cutoff``."""
    totals = dict(sales.groupBy((F.col("month") % 12).alias("m")).agg(F.sum("units").cast("double")).collect())
    mean = sum(totals.values()) / 12
    # A month that never sold anything has no index to divide by; a small one stands for it.
    season = tuple(max(totals.get(m, 0.0) / mean, 0.05) if mean > 0 else 1.0 for m in range(12))
    start = cutoff - 12
    later = sales.where(F.col("month").between(start, start + HORIZON - 1)).groupBy(*PAIR).agg(F.sum("units").alias("sold"))
    outcome = pair_levels(sales, start, season).join(later, list(PAIR), "left")
    index = sum(season[(start + k) % 12] for k in range(HORIZON))
    rates = {gap: sold / level for gap, sold, level in outcome.groupBy("gap").agg(F.coalesce(F.sum("sold"), F.lit(0)), F.sum("level") * index).collect() if level}
    # If fewer than half of the pairs return, no sale at all is the nearest single guess for each of them.
    return DemandModel(season, tuple(rate if (rate := min(rates.get(gap, float(gap == 0)), 1.0)) >= 0.5 else 0.0 for gap in range(12)))


def demand_forecast(spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2023, 9, 1)) -> DataFrame:
    """Predicted units of the four months from ``cutoff`` on, beside what was sold and what planners had forecast.

    One row per month for every product and customer with a current sale in
    the 12 months before. Only sales dated before ``cutoff`` influence the
    prediction. ``cutoff`` is the first day of a month.
    """
    wh = open_warehouse(spark, data_dir)
    seasons = F.col("date").between(F.lit(cutoff.replace(year=cutoff.year - SEASON_YEARS)), F.lit(cutoff - dt.timedelta(days=1)))
    raw, _ = split_quarantine(wh.table("fact_sales_monthly").where(seasons))
    past = latest_per_key(raw, "sold_quantity").select(*PAIR, _month("date").alias("month"), F.coalesce("sold_quantity", F.lit(0)).alias("units"))
    # The fit and the forecast read these rows several times, so the current ones are picked once.
    past = snapshot(past)
    first = _months(cutoff)
    model = fit_demand(past, first)
    months = [dt.date((first + k) // 12, (first + k) % 12 + 1, 1) for k in range(HORIZON)]
    index = F.explode(F.array(*[F.struct(F.lit(day).alias("date"), F.lit(model.season[day.month - 1]).alias("index")) for day in months]))
    rate = F.element_at(F.array(*map(F.lit, model.returns)), (F.col("gap") + 1).cast("int"))
    predicted = pair_levels(past, first, model.season).select(*PAIR, (F.col("level") * rate).alias("level"), index.alias("m"))
    predicted = predicted.select(F.col("m.date").alias("date"), *PAIR, (F.col("level") * F.col("m.index")).alias("predicted_quantity"))

    def ahead(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("date").between(F.lit(months[0]), F.lit(months[-1])))

    known = combine_actuals_forecasts(ahead(current_sales(wh)), ahead(current_forecasts(wh))).drop("fiscal_year")
    found = join_facts(predicted, known, list(FEED_KEY), "left")
    return found.select(*FEED_KEY, "predicted_quantity", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("sold_quantity", "forecast_quantity")])


def _magnitude(forecast: Column) -> Column:
    """The power of two below a forecast; -1 for one of nothing."""
    return F.when(forecast < 1, -1).otherwise(F.floor(F.log2(forecast.cast("double")))).cast("int")


def fit_ranges(past: DataFrame, low: float, high: float) -> dict[int | None, tuple[float, float]]:
    """Between which multiples of a forecast sales lay, for each magnitude with at least 30 forecasts; ``None`` holds those of all.

    A forecast of nothing counts as one unit, so its multiples are units.
    """
    multiple = F.col("sold_quantity") / F.greatest("forecast_quantity", F.lit(1))
    misses = past.select(_magnitude(F.col("forecast_quantity")).alias("magnitude"), multiple.alias("multiple"))
    quantiles = F.percentile_approx("multiple", F.array(F.lit(low), F.lit(high)), 10_000)
    learned = misses.rollup("magnitude").agg(F.count(F.lit(1)).alias("n"), quantiles.alias("q")).collect()
    # Without any past forecast, a range reaches from nothing to twice the forecast.
    return {None: (0.0, 2.0)} | {r.magnitude: (max(r.q[0], 0.0), max(r.q[1], 0.0)) for r in learned if r.q and (r.n >= 30 or r.magnitude is None)}


def forecast_ranges(
    spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2023, 9, 1), low: float = 0.03, high: float = 0.96
) -> DataFrame:
    """Each planners' forecast of the four months from ``cutoff`` on, with a range that sales should hit nine times in ten.

    The range is cut from the twelve months before ``cutoff``: below it lay
    the part ``low`` of sales, above it all but ``high``. Later sales stand
    beside the range and never influence it.
    """
    wh, first = open_warehouse(spark, data_dir), _months(cutoff)
    end = dt.date((first + HORIZON) // 12, (first + HORIZON) % 12 + 1, 1)

    def forecasts_with_sales(start: dt.date, until: dt.date) -> DataFrame:
        dated = (F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(until))
        sales = current_sales(wh).where(dated).select(*FEED_KEY, "sold_quantity")
        rows = join_facts(current_forecasts(wh).where(dated).select(*FEED_KEY, "forecast_quantity"), sales, list(FEED_KEY), "left")
        return rows.select(*FEED_KEY, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("forecast_quantity", "sold_quantity")])

    bounds = fit_ranges(forecasts_with_sales(cutoff.replace(year=cutoff.year - 1), cutoff), low, high)
    usual = bounds.pop(None)
    rows = forecasts_with_sales(cutoff, end)
    magnitude, units = _magnitude(F.col("forecast_quantity")), F.greatest("forecast_quantity", F.lit(1))

    def bound(side: int) -> Column:
        multiple = F.lit(usual[side])
        for known, sides in bounds.items():
            multiple = F.when(magnitude == known, sides[side]).otherwise(multiple)
        return units * multiple

    return rows.select(*FEED_KEY, "forecast_quantity", bound(0).alias("low_quantity"), bound(1).alias("high_quantity"), "sold_quantity")
