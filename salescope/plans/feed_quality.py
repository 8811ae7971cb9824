"""Loading the raw monthly feeds into current tables, and feed audits.

``clean_sales_monthly`` and ``clean_forecast_monthly`` are the load jobs:
they read a feed with its declared schema, set aside rows missing a
required column (quarantine), keep the current row of every key (see
:mod:`salescope.sources.feeds`), derive the fiscal year from the date and
store the result partitioned by fiscal year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators.lookup import join_facts
from salescope.plans.sql_blocks import with_blocks
from salescope.session import new_table_path
from salescope.sources.feeds import (
    FEED_KEY,
    FEED_MEASURE,
    current_forecasts,
    current_sales,
    latest_per_key,
    pack_version,
    split_quarantine,
    unpack_version,
)
from salescope.sources.tables import StoredTable
from salescope.sources.warehouse import Warehouse, open_warehouse

SALES_COLUMNS = ["date", "fiscal_year", "product_code", "customer_code", "sold_quantity", "loaded_at"]
FORECAST_COLUMNS = ["date", "fiscal_year", "product_code", "customer_code", "forecast_quantity", "loaded_at"]


def orphan_rows(current: DataFrame, source: str, wh: Warehouse) -> DataFrame:
    """Current feed rows whose product or customer code is in no dimension.

    ``missing`` is 'product', 'customer' or 'both'. Codes match exactly.
    """
    products = wh.products().select("product_code", F.lit(True).alias("_has_product"))
    customers = wh.customers().select("customer_code", F.lit(True).alias("_has_customer"))
    rows = current.select(*FEED_KEY).join(products, "product_code", "left").join(customers, "customer_code", "left")
    no_p = F.col("_has_product").isNull()
    no_c = F.col("_has_customer").isNull()
    missing = F.when(no_p & no_c, F.lit("both")).when(no_p, F.lit("product")).when(no_c, F.lit("customer"))
    return rows.where(no_p | no_c).select(
        F.lit(source).alias("source"), "date", "product_code", "customer_code", missing.alias("missing")
    )


def load_current_table(
    spark: SparkSession,
    data_dir: str,
    feed: str,
    table_path: str | None = None,
    quarantine_path: str | None = None,
    orphans_path: str | None = None,
) -> StoredTable:
    """Load one raw feed into its current table.

    Writes the quarantined rows, the stored table (partitioned by fiscal
    year) and, for the report, the orphan rows of the loaded table.
    Paths default to fresh folders below the shared checkpoint folder.
    """
    wh = open_warehouse(spark, data_dir)
    measure = FEED_MEASURE[feed]
    valid, rejected = split_quarantine(wh.table(feed))
    base = feed.replace("fact_", "")
    rejected.write.mode("errorifexists").parquet(quarantine_path or new_table_path(spark, f"{base}_quarantine"))
    current = latest_per_key(valid, measure)
    table = StoredTable.create(spark, table_path or new_table_path(spark, f"current_{base}"), current, f"current_{base}")
    source = "sales" if feed == "fact_sales_monthly" else "forecast"
    orphan_rows(table.read(), source, wh).write.mode("errorifexists").parquet(
        orphans_path or new_table_path(spark, f"{base}_orphans")
    )
    return table


def clean_sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw sales feed into the current sales table and read it back."""
    return load_current_table(spark, data_dir, "fact_sales_monthly").read().select(*SALES_COLUMNS)


def clean_forecast_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw forecast feed into the current forecast table and read it back."""
    return load_current_table(spark, data_dir, "fact_forecast_monthly").read().select(*FORECAST_COLUMNS)


def orphan_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current sales and forecast rows whose product or customer code is in no dimension."""
    wh = open_warehouse(spark, data_dir)
    return orphan_rows(current_sales(wh), "sales", wh).unionByName(
        orphan_rows(current_forecasts(wh), "forecast", wh)
    )


def sales_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales keys loaded more than once, with the number of loads, of
    distinct quantities (NULL counting as one value), the quantity kept and
    the number of exact replays.

    Two aggregations: identical whole rows collapse first (map-side), so a
    key replayed any number of times costs one row per distinct version in
    the second, per-key aggregation.
    """
    wh = open_warehouse(spark, data_dir)
    raw = wh.table("fact_sales_monthly")
    whole_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = whole_rows.groupBy(*FEED_KEY).agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("_versions"),
        (
            F.count_distinct("sold_quantity")
            + F.max(F.col("sold_quantity").isNull().cast("int"))
        ).alias("n_quantities"),
        F.max(pack_version(F.col("loaded_at"), F.col("sold_quantity"))).alias("_won"),
    )
    return per_key.where(F.col("n_rows") >= 2).select(
        *FEED_KEY,
        F.col("n_rows").cast("bigint"),
        F.col("n_quantities").cast("bigint"),
        unpack_version(F.col("_won"))[1].alias("kept_quantity"),
        (F.col("n_rows") - F.col("_versions")).cast("bigint").alias("exact_replays"),
    )


def sales_date_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last month, distinct months and row count of current sales
    and of current forecasts."""
    wh = open_warehouse(spark, data_dir)

    def span(current: DataFrame, source: str) -> DataFrame:
        return current.agg(
            F.min("date").alias("first_month"),
            F.max("date").alias("last_month"),
            F.count_distinct("date").alias("months"),
            F.count(F.lit(1)).alias("rows"),
        ).select(F.lit(source).alias("source"), "first_month", "last_month", "months", "rows")

    return span(current_sales(wh), "sales").unionByName(span(current_forecasts(wh), "forecast"))


def unforecast_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current sales with no current forecast of the same key (a forecast of
    NULL or 0 still counts as a forecast)."""
    wh = open_warehouse(spark, data_dir)
    return join_facts(current_sales(wh), current_forecasts(wh).select(*FEED_KEY), list(FEED_KEY), "left_anti").select(
        "date", "fiscal_year", "product_code", "customer_code", "sold_quantity"
    )


def unsold_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current forecasts with no current sale of the same key (a sale of
    NULL or 0 still counts as a sale); future months appear."""
    wh = open_warehouse(spark, data_dir)
    return join_facts(current_forecasts(wh), current_sales(wh).select(*FEED_KEY), list(FEED_KEY), "left_anti").select(
        "date", "fiscal_year", "product_code", "customer_code", "forecast_quantity"
    )


def _late_loads(current: DataFrame, late_after_months: int) -> DataFrame:
    """Per fiscal year: rows, rows loaded on or after the first day of the
    month ``late_after_months`` after their own month, their share in
    percent and the longest wait in days from the first of the month to the
    UTC day of loading. Days come from epoch values, so the result does not
    depend on the session time zone."""
    rows = current.select(
        "fiscal_year",
        F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000)).alias("_load_day"),
        F.unix_date("date").alias("_month_day"),
        F.unix_date(F.add_months("date", late_after_months)).alias("_late_from"),
    )
    late = F.col("_load_day") >= F.col("_late_from")
    return rows.groupBy("fiscal_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.col("_load_day") - F.col("_month_day")).cast("bigint").alias("max_lag_days"),
    ).select(
        "fiscal_year", "rows", "late_rows",
        (F.col("late_rows").cast("double") * 100 / F.col("rows").cast("double")).alias("late_pct"),
        "max_lag_days",
    )


def late_sales_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late current sales arrive, per fiscal year.

    A current row is late when it was loaded on or after the first day of
    the second month after its sales month (so a September sale loaded in
    November or later). ``late_pct`` is the share of late rows in percent
    (a double); ``max_lag_days`` is the longest wait, in days, from the
    first day of the sales month to the UTC day of loading. Large late
    shares explain why the upsert and stream jobs accept rows for any month.
    """
    return _late_loads(current_sales(open_warehouse(spark, data_dir)), 2)


def late_forecast_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many current forecasts were made after their month had begun.

    A forecast is late when it was loaded on or after the first day of the
    month it forecasts; such a row already knows part of the month it
    predicts, which flatters accuracy. Columns as in ``late_sales_loads``;
    ``max_lag_days`` is negative when every forecast of a year came early.
    """
    return _late_loads(current_forecasts(open_warehouse(spark, data_dir)), 0)


# -- SQL statements of the same results, over the raw tables --------------

CLEAN_SALES_MONTHLY_SQL = with_blocks(["current_sales"], "SELECT * FROM current_sales")
CLEAN_FORECAST_MONTHLY_SQL = with_blocks(["current_forecasts"], "SELECT * FROM current_forecasts")


def _orphans_sql(relation: str, source: str) -> str:
    return f"""
SELECT '{source}' AS source, r.date, r.product_code, r.customer_code,
       CASE WHEN p.product_code IS NULL AND c.customer_code IS NULL THEN 'both'
            WHEN p.product_code IS NULL THEN 'product' ELSE 'customer' END AS missing
FROM {relation} r
LEFT JOIN dim_product p ON p.product_code = r.product_code
LEFT JOIN dim_customer c ON c.customer_code = r.customer_code
WHERE p.product_code IS NULL OR c.customer_code IS NULL"""


ORPHAN_FACT_ROWS_SQL = with_blocks(
    ["current_sales", "current_forecasts"],
    _orphans_sql("current_sales", "sales") + "\nUNION ALL" + _orphans_sql("current_forecasts", "forecast"),
)

SALES_KEY_CONFLICTS_SQL = with_blocks(
    ["current_sales"],
    """
SELECT k.date, k.product_code, k.customer_code, k.n_rows, k.n_quantities,
       cs.sold_quantity AS kept_quantity, CAST(k.n_rows - w.n_whole AS BIGINT) AS exact_replays
FROM keys k
JOIN whole w ON w.date = k.date AND w.product_code = k.product_code AND w.customer_code = k.customer_code
LEFT JOIN current_sales cs
  ON cs.date = k.date AND cs.product_code = k.product_code AND cs.customer_code = k.customer_code
""",
    extra=[
        ("keys", """
SELECT date, product_code, customer_code, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(COUNT(DISTINCT sold_quantity) + MAX(CASE WHEN sold_quantity IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_quantities
FROM fact_sales_monthly
GROUP BY date, product_code, customer_code
HAVING COUNT(*) >= 2"""),
        ("whole", """
SELECT date, product_code, customer_code, COUNT(*) AS n_whole
FROM (SELECT DISTINCT * FROM fact_sales_monthly) d
GROUP BY date, product_code, customer_code"""),
    ],
)

SALES_DATE_SPAN_SQL = with_blocks(["current_sales", "current_forecasts"], """
SELECT 'sales' AS source, MIN(date) AS first_month, MAX(date) AS last_month,
       CAST(COUNT(DISTINCT date) AS BIGINT) AS months, CAST(COUNT(*) AS BIGINT) AS rows
FROM current_sales
UNION ALL
SELECT 'forecast', MIN(date), MAX(date), CAST(COUNT(DISTINCT date) AS BIGINT), CAST(COUNT(*) AS BIGINT)
FROM current_forecasts
""")

UNFORECAST_SALES_SQL = with_blocks(["current_sales", "current_forecasts"], """
SELECT s.date, s.fiscal_year, s.product_code, s.customer_code, s.sold_quantity
FROM current_sales s
WHERE NOT EXISTS (SELECT 1 FROM current_forecasts f
                  WHERE f.date = s.date AND f.product_code = s.product_code AND f.customer_code = s.customer_code)
""")

UNSOLD_FORECASTS_SQL = with_blocks(["current_sales", "current_forecasts"], """
SELECT f.date, f.fiscal_year, f.product_code, f.customer_code, f.forecast_quantity
FROM current_forecasts f
WHERE NOT EXISTS (SELECT 1 FROM current_sales s
                  WHERE f.date = s.date AND f.product_code = s.product_code AND f.customer_code = s.customer_code)
""")

def _late_loads_sql(relation: str, late_after_months: int) -> str:
    return with_blocks([relation], f"""
SELECT fiscal_year, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE load_day >= late_from) AS BIGINT) AS late_rows,
       CAST(COUNT(*) FILTER (WHERE load_day >= late_from) AS DOUBLE) * 100 / CAST(COUNT(*) AS DOUBLE) AS late_pct,
       CAST(MAX(load_day - month_day) AS BIGINT) AS max_lag_days
FROM (
  SELECT fiscal_year,
         floor(epoch_us(loaded_at) / 86400000000) AS load_day,
         CAST(date - DATE '1970-01-01' AS BIGINT) AS month_day,
         CAST(CAST(date + INTERVAL {late_after_months} MONTH AS DATE) - DATE '1970-01-01' AS BIGINT) AS late_from
  FROM {relation}
) d
GROUP BY fiscal_year
""")


LATE_SALES_LOADS_SQL = _late_loads_sql("current_sales", 2)
LATE_FORECAST_LOADS_SQL = _late_loads_sql("current_forecasts", 0)

