"""Changes to the stored actuals-versus-forecast table.

New sales or forecast rows *set* the quantity of their side for their key
(they never add to it), so applying a batch twice leaves the same table.
Within a batch, a key's value is its current row by the feed rule (latest
``loaded_at``, ties to the larger quantity); a NULL quantity is stored as
0, and a key new to the table gets 0 on the other side. Only the months
the batch touches are rewritten. Deletes from the feeds are not
carried over; deleting act_est rows is its own explicit operation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.fiscal import fiscal_year
from salescope.plans.forecast import ACT_EST_COLUMNS, combine_actuals_forecasts
from salescope.plans.sql_blocks import act_est_sql, current_rows_sql, with_blocks
from salescope.operators.lookup import join_facts
from salescope.session import new_table_path
from salescope.sources.current_tables import merge_versions, touched_months
from salescope.sources.feeds import FEED_KEY, FEED_MEASURE, current_forecasts, current_sales, latest_per_key, split_quarantine
from salescope.sources.tables import StoredTable, snapshot
from salescope.sources.warehouse import Warehouse, open_warehouse

UTC = dt.timezone.utc
#: Default split between the starting table and the applied batch.
DEFAULT_CUTOFF = dt.datetime(2023, 1, 1, tzinfo=UTC)

SIDE_OF_MEASURE = {"sold_quantity": "forecast_quantity", "forecast_quantity": "sold_quantity"}


def apply_batch(table: StoredTable, batch_rows: DataFrame, measure: str) -> list[tuple]:
    """Set ``measure`` on ``table`` from raw feed rows; returns the months rewritten.

    ``batch_rows`` are raw rows of one feed (date, product_code,
    customer_code, <measure>, loaded_at). Rows of the touched months are
    full-outer-joined with the batch winners: a batch key takes the batch
    value, the other side keeps its value or starts at 0.
    """
    other = SIDE_OF_MEASURE[measure]
    valid, _ = split_quarantine(batch_rows)
    winners = latest_per_key(valid, measure).select(
        *FEED_KEY, "fiscal_year", F.coalesce(F.col(measure), F.lit(0)).cast("bigint").alias("_new")
    )
    touched = touched_months(table, valid)
    if not touched:
        return []
    old = table.read_partitions(touched).withColumn("_stored", F.lit(True))
    merged = old.join(winners.drop("fiscal_year"), list(FEED_KEY), "full").select(
        "date",
        fiscal_year("date").alias("fiscal_year"),
        "product_code",
        "customer_code",
        F.coalesce(F.col("_new"), F.col(measure)).cast("bigint").alias(measure),
        F.when(F.col("_stored"), F.col(other)).otherwise(F.lit(0)).cast("bigint").alias(other),
    )
    table.replace_partitions(touched, merged.select(*ACT_EST_COLUMNS))
    return touched


def _split_feed(spark: SparkSession, data_dir: str, table: str, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    wh = open_warehouse(spark, data_dir)
    rows = wh.table(table)
    ts = F.lit(cutoff)
    return rows.where(F.col("loaded_at") < ts), rows.where(F.col("loaded_at") >= ts)


def _upsert_job(spark: SparkSession, data_dir: str, feed: str, cutoff: dt.datetime, table_path: str | None) -> DataFrame:
    sales_before, sales_after = _split_feed(spark, data_dir, "fact_sales_monthly", cutoff)
    fc_before, fc_after = _split_feed(spark, data_dir, "fact_forecast_monthly", cutoff)
    start = combine_actuals_forecasts(
        latest_per_key(split_quarantine(sales_before)[0], "sold_quantity"),
        latest_per_key(split_quarantine(fc_before)[0], "forecast_quantity"),
    )
    table = StoredTable.create(spark, table_path or new_table_path(spark, "act_est"), start, "act_est")
    batch = sales_after if feed == "fact_sales_monthly" else fc_after
    apply_batch(table, batch, FEED_MEASURE[feed])
    return table.read()


def upsert_actuals(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF, table_path: str | None = None
) -> DataFrame:
    """Build act_est from rows loaded before ``cutoff``, then apply every
    sales row loaded from ``cutoff`` on as one batch; returns the table."""
    return _upsert_job(spark, data_dir, "fact_sales_monthly", cutoff, table_path)


def upsert_forecasts(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF, table_path: str | None = None
) -> DataFrame:
    """Build act_est from rows loaded before ``cutoff``, then apply every
    forecast row loaded from ``cutoff`` on as one batch; returns the table."""
    return _upsert_job(spark, data_dir, "fact_forecast_monthly", cutoff, table_path)


def delete_act_est_keys(
    spark: SparkSession,
    data_dir: str,
    customer_code: int = 8000000000,
    fy: int = 2024,
    table_path: str | None = None,
) -> DataFrame:
    """Build act_est, then delete the rows of one customer in one fiscal
    year, rewriting only the partitions that held them (a partition left
    empty is removed); returns the table."""
    from salescope.plans.forecast import store_act_est

    table = store_act_est(spark, data_dir, table_path)
    table.delete_where((F.col("customer_code") == customer_code) & (F.col("fiscal_year") == fy))
    return table.read()


class InvalidDate(ValueError):
    """A typed row's date text is no date of the calendar."""


def typed_rows(rows: DataFrame, measure: str) -> DataFrame:
    """Feed rows from typed ones: ``date`` as ISO text, ``product_code``, ``customer_code`` and ``measure``.

    They count as loaded now. Raises :class:`InvalidDate` if a date text is
    missing or no valid date, before anything is written.
    """
    dated = rows.withColumn("_date", F.when(F.col("date").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date("date", "yyyy-MM-dd")))
    if wrong := dated.where(F.col("_date").isNull()).select("date").head(5):
        raise InvalidDate(f"no valid dates: {', '.join(repr(r.date) for r in wrong)}")
    loaded_at = F.lit(dt.datetime.now(UTC))
    return dated.select(F.col("_date").alias("date"), "product_code", F.col("customer_code").cast("bigint"), F.col(measure).cast("bigint"), loaded_at.alias("loaded_at"))


def insert_typed_rows(act_est: StoredTable, typed: list[tuple[StoredTable, DataFrame, str]]) -> None:
    """Insert typed rows into stored feed tables and into the stored actuals-versus-forecast table.

    ``typed`` lists, for each side, its table of current rows, the typed rows
    and the name of their quantity. All date texts are checked before any
    table changes.
    """
    checked = [(feed, typed_rows(rows, measure), measure) for feed, rows, measure in typed]
    for feed, rows, measure in checked:
        merge_versions(feed, rows, measure)
        apply_batch(act_est, rows, measure)


def fill_missing_quantities(act_est: StoredTable) -> None:
    """Turn every NULL quantity of the stored table into 0; months without one are not rewritten."""
    sides = list(SIDE_OF_MEASURE)
    missing = F.col(sides[0]).isNull() | F.col(sides[1]).isNull()
    act_est.update_where(missing, {side: F.coalesce(side, F.lit(0)) for side in sides})


def repair_act_est(table: StoredTable, wh: Warehouse) -> DataFrame:
    """Make a stored actuals-versus-forecast table equal to its feeds again.

    Missed loads and rows deleted at the source let the table drift. Returns
    one row per key that differed, with the action taken ('insert', 'update'
    or 'delete') and the quantities before and after it. Only months with a
    difference are rewritten, and one that the repair leaves empty is
    removed. A repaired table has no differences, so a second run changes nothing.
    """
    sides = list(SIDE_OF_MEASURE)
    stored = table.read().select(*FEED_KEY, *[F.col(side).alias(f"stored_{side}") for side in sides], F.lit(True).alias("_stored"))
    found = combine_actuals_forecasts(current_sales(wh), current_forecasts(wh)).drop("fiscal_year").withColumn("_found", F.lit(True))
    both = join_facts(found, stored, list(FEED_KEY), "full")
    action = F.when(F.col("_stored").isNull(), "insert").when(F.col("_found").isNull(), "delete").otherwise("update")
    same = F.lit(True)
    for side in sides:
        same &= F.col(side).eqNullSafe(F.col(f"stored_{side}"))
    # A key that only one side has differs even if its quantities are missing.
    same &= F.col("_stored").isNotNull() & F.col("_found").isNotNull()
    drift = both.where(~same).withColumn("action", action).withColumn("fiscal_year", fiscal_year("date"))
    drift = snapshot(drift.select("date", "fiscal_year", "product_code", "customer_code", "action", *[f"stored_{side}" for side in sides], *sides))
    touched = table.partitions_of(drift)
    if touched:
        months = F.col("date").isin([month for _, month in touched])
        right = combine_actuals_forecasts(current_sales(wh).where(months), current_forecasts(wh).where(months))
        table.replace_partitions(touched, right.select(*ACT_EST_COLUMNS))
    return drift


#: A sales row and a forecast row as a planner types them: date text, product, customer, quantity.
TYPED_SALE = ("2030-09-01", "haha", 99, 89)
TYPED_FORECAST = ("2030-09-01", "haha", 99, 104)


def manual_act_est_changes(
    spark: SparkSession, data_dir: str, sale: tuple = TYPED_SALE, forecast: tuple = TYPED_FORECAST, folder: str | None = None
) -> DataFrame:
    """Correct the stored actuals-versus-forecast table by hand: fill its
    missing quantities, then type in a sale and a forecast.

    The job stores the current sales, the current forecasts and their full
    join (a side that a key lacks is NULL) below ``folder``, then changes all
    three; returns the joined table.
    """
    wh = open_warehouse(spark, data_dir)
    folder = folder or new_table_path(spark, "typed_changes")
    sales = StoredTable.create(spark, f"{folder}/current_sales", current_sales(wh), "current_sales")
    forecasts = StoredTable.create(spark, f"{folder}/current_forecasts", current_forecasts(wh), "current_forecasts")
    joined = join_facts(sales.read().drop("fiscal_year", "loaded_at"), forecasts.read().drop("fiscal_year", "loaded_at"), list(FEED_KEY), "full")
    act_est = StoredTable.create(spark, f"{folder}/act_est", joined.withColumn("fiscal_year", fiscal_year("date")).select(*ACT_EST_COLUMNS), "act_est")
    fill_missing_quantities(act_est)
    columns = "date string, product_code string, customer_code bigint"
    insert_typed_rows(act_est, [
        (sales, spark.createDataFrame([sale], f"{columns}, sold_quantity bigint"), "sold_quantity"),
        (forecasts, spark.createDataFrame([forecast], f"{columns}, forecast_quantity bigint"), "forecast_quantity"),
    ])
    return act_est.read()


# -- SQL statements of the same results, over the raw tables --------------

_CUTOFF_SQL = "TIMESTAMPTZ '2023-01-01 00:00:00+00'"
_OUT = "SELECT date, fiscal_year, product_code, customer_code, sold_quantity, forecast_quantity FROM act"

UPSERT_ACTUALS_SQL = with_blocks([], _OUT, extra=[
    ("s", current_rows_sql("fact_sales_monthly", "sold_quantity")),
    ("f", current_rows_sql("fact_forecast_monthly", "forecast_quantity", f"loaded_at < {_CUTOFF_SQL}")),
    ("act", act_est_sql("s", "f")),
])

UPSERT_FORECASTS_SQL = with_blocks([], _OUT, extra=[
    ("s", current_rows_sql("fact_sales_monthly", "sold_quantity", f"loaded_at < {_CUTOFF_SQL}")),
    ("f", current_rows_sql("fact_forecast_monthly", "forecast_quantity")),
    ("act", act_est_sql("s", "f")),
])

DELETE_ACT_EST_KEYS_SQL = with_blocks(["act_est"], """
SELECT date, fiscal_year, product_code, customer_code, sold_quantity, forecast_quantity
FROM act_est WHERE NOT (customer_code = 8000000000 AND fiscal_year = 2024)
""")

MANUAL_ACT_EST_CHANGES_SQL = with_blocks(["act_est"], """
SELECT date, fiscal_year, product_code, customer_code, sold_quantity, forecast_quantity FROM act_est
UNION ALL SELECT DATE '2030-09-01', 2031, 'haha', 99, 89, 104
""")
