"""Actuals versus forecast, and forecast accuracy.

The actual-versus-forecast rows ("act_est") hold every key found in current
sales or current forecasts with both quantities, a missing side or a NULL
quantity counting as 0. They are one full outer join of the two current
feeds on their shared key. Both sides come out of an aggregation already
hash-partitioned on that key, so the join shuffles nothing more.

A full outer join does not let Catalyst push a filter on the merged key
into its inputs, so a fiscal-year argument is applied to each input (as a
pushed date range) before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.fiscal import fiscal_year
from salescope.operators.accuracy import (
    accuracy_guarded_by,
    clamped_accuracy,
    error_sums,
    pct_of_forecast,
)
from salescope.operators.lookup import join_facts
from salescope.plans.sql_blocks import clamp_sql, pct_of_forecast_sql, with_blocks
from salescope.session import new_table_path
from salescope.sources.feeds import FEED_KEY, current_forecasts, current_sales
from salescope.sources.tables import StoredTable, snapshot
from salescope.sources.warehouse import Warehouse, open_warehouse

ACT_EST_COLUMNS = ["date", "fiscal_year", "product_code", "customer_code", "sold_quantity", "forecast_quantity"]
REPORT_COLUMNS = [
    "customer_code", "sold_quantity", "forecast_quantity", "net_error", "net_error_pct",
    "abs_error", "abs_error_pct", "customer", "market", "forecast_accuracy_pct",
]


def combine_actuals_forecasts(sales: DataFrame, forecasts: DataFrame, flags: bool = False) -> DataFrame:
    """Full outer join of current sales and forecasts into act_est rows.

    With ``flags`` the result also carries ``_in_sales`` and
    ``_in_forecast`` telling which sides had the key.
    """
    s = sales.select(*FEED_KEY, "sold_quantity", F.lit(True).alias("_in_sales"))
    f = forecasts.select(*FEED_KEY, "forecast_quantity", F.lit(True).alias("_in_forecast"))
    joined = join_facts(s, f, list(FEED_KEY), "full")
    cols = [
        "date",
        fiscal_year("date").alias("fiscal_year"),
        "product_code",
        "customer_code",
        F.coalesce("sold_quantity", F.lit(0)).cast("bigint").alias("sold_quantity"),
        F.coalesce("forecast_quantity", F.lit(0)).cast("bigint").alias("forecast_quantity"),
    ]
    if flags:
        cols += [
            F.coalesce("_in_sales", F.lit(False)).alias("_in_sales"),
            F.coalesce("_in_forecast", F.lit(False)).alias("_in_forecast"),
        ]
    return joined.select(*cols)


def act_est_rows(wh: Warehouse, years: list[int] | None = None) -> DataFrame:
    """Act_est rows computed from the feeds, optionally for some fiscal years."""
    return combine_actuals_forecasts(current_sales(wh, years), current_forecasts(wh, years))


def store_act_est(spark: SparkSession, data_dir: str, table_path: str | None = None) -> StoredTable:
    """Build the act_est rows and store them partitioned by fiscal year and month."""
    wh = open_warehouse(spark, data_dir)
    path = table_path or new_table_path(spark, "act_est")
    return StoredTable.create(spark, path, act_est_rows(wh), "act_est")


def build_act_est(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the actuals-versus-forecast table; returns its rows."""
    return store_act_est(spark, data_dir).read()


def act_est_for_year(spark: SparkSession, data_dir: str, fy: int = 2022, table_path: str | None = None) -> DataFrame:
    """The act_est rows of one fiscal year, read from the stored table.

    Only that year's partition folder is read. Without ``table_path`` the
    table is built first.
    """
    if table_path:
        table = StoredTable(spark, table_path, _act_est_schema(spark))
    else:
        table = store_act_est(spark, data_dir)
    return table.read([fy])


def _act_est_schema(spark: SparkSession):
    from pyspark.sql import types as T

    return T.StructType(
        [
            T.StructField("date", T.DateType()),
            T.StructField("fiscal_year", T.IntegerType()),
            T.StructField("product_code", T.StringType()),
            T.StructField("customer_code", T.LongType()),
            T.StructField("sold_quantity", T.LongType()),
            T.StructField("forecast_quantity", T.LongType()),
        ]
    )


def act_est_row_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row checking act_est against its inputs: total rows, keys in
    both feeds, sales-only and forecast-only keys, and the row counts of
    the two current tables, counted on their own so that the laws
    rows = matched + sales_only + forecast_only and
    sales_rows = matched + sales_only (likewise for forecasts) are a real
    check.

    All six counts come from one global aggregation over a tagged union of
    the act_est rows and the two current tables; the current-row shuffles
    are shared (Spark reuses identical exchanges) and no join is needed.
    """
    wh = open_warehouse(spark, data_dir)
    sales, forecasts = current_sales(wh), current_forecasts(wh)
    rows = combine_actuals_forecasts(sales, forecasts, flags=True)
    tagged = (
        rows.select(F.lit("act_est").alias("_src"), "_in_sales", "_in_forecast")
        .unionByName(sales.select(F.lit("sales").alias("_src"), F.lit(None).cast("boolean").alias("_in_sales"),
                                  F.lit(None).cast("boolean").alias("_in_forecast")))
        .unionByName(forecasts.select(F.lit("forecast").alias("_src"), F.lit(None).cast("boolean").alias("_in_sales"),
                                      F.lit(None).cast("boolean").alias("_in_forecast")))
    )
    act = F.col("_src") == "act_est"
    s, f = F.col("_in_sales"), F.col("_in_forecast")
    return tagged.agg(
        F.count_if(act).cast("bigint").alias("rows"),
        F.count_if(act & s & f).cast("bigint").alias("matched"),
        F.count_if(act & s & ~f).cast("bigint").alias("sales_only"),
        F.count_if(act & ~s & f).cast("bigint").alias("forecast_only"),
        F.count_if(F.col("_src") == "sales").cast("bigint").alias("sales_rows"),
        F.count_if(F.col("_src") == "forecast").cast("bigint").alias("forecast_rows"),
    )


def forecast_net_error(spark: SparkSession, data_dir: str, fy: int = 2023) -> DataFrame:
    """Signed forecast error per customer code for a fiscal year; positive means over-forecast."""
    wh = open_warehouse(spark, data_dir)
    rows = act_est_rows(wh, [fy])
    return rows.groupBy("customer_code").agg(
        F.sum(F.col("forecast_quantity") - F.col("sold_quantity")).cast("bigint").alias("net_error")
    )


def forecast_bias(spark: SparkSession, data_dir: str, fy: int = 2023) -> DataFrame:
    """Per customer: net error after overs and unders cancel, its absolute
    value, both as percentages of forecast, and the matching accuracies
    (not clamped, so they can exceed 100)."""
    wh = open_warehouse(spark, data_dir)
    sums = act_est_rows(wh, [fy]).groupBy("customer_code").agg(*error_sums())
    t = F.col("forecast_quantity")
    net_pct = pct_of_forecast(F.col("net_error"), t)
    abs_net_pct = pct_of_forecast(F.abs(F.col("net_error")), t)
    return sums.select(
        "customer_code",
        "net_error",
        F.abs("net_error").cast("bigint").alias("abs_net_error"),
        net_pct.alias("net_error_pct"),
        abs_net_pct.alias("abs_net_error_pct"),
        (F.lit(100.0) - net_pct).alias("forecast_accuracy_net_error"),
        (F.lit(100.0) - abs_net_pct).alias("forecast_accuracy_abs_error"),
    )


def accuracy_report(wh: Warehouse, fy: int, clamp_on: str = "abs_error_pct") -> DataFrame:
    """Per-customer accuracy report for one fiscal year.

    Errors are summed per customer code first and the customer dimension is
    joined afterwards, to one row per customer instead of one per sale.
    ``clamp_on`` names the percentage whose excess over 100 sets the
    accuracy to 0: ``abs_error_pct`` (the standard report, accuracy within
    0 to 100) or ``net_error_pct`` (the earlier variant, which can go
    below 0).
    """
    sums = act_est_rows(wh, [fy]).groupBy("customer_code").agg(*error_sums())
    t = F.col("forecast_quantity")
    sums = sums.withColumns(
        {
            "net_error_pct": pct_of_forecast(F.col("net_error"), t),
            "abs_error_pct": pct_of_forecast(F.col("abs_error"), t),
        }
    )
    customers = wh.customers().select("customer_code", "customer", "market")
    report = sums.join(customers, "customer_code")
    if clamp_on == "abs_error_pct":
        acc = clamped_accuracy(F.col("abs_error_pct"))
    else:
        acc = accuracy_guarded_by(F.col(clamp_on), F.col("abs_error_pct"))
    return report.withColumn("forecast_accuracy_pct", acc).select(*REPORT_COLUMNS)


def _best_first(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("forecast_accuracy_pct").desc_nulls_last(), F.col("customer_code"))


def forecast_accuracy(spark: SparkSession, data_dir: str, fy: int = 2023, view_name: str | None = None) -> DataFrame:
    """Forecast accuracy of every customer in a fiscal year, floored at 0,
    best first. The report is kept as a snapshot that later queries in the
    session reuse unchanged, as temp view ``view_name`` (default:
    ``forecast_accuracy_<year>``)."""
    wh = open_warehouse(spark, data_dir)
    return _best_first(snapshot(accuracy_report(wh, fy), view_name or f"forecast_accuracy_{fy}"))


def forecast_accuracy_unclamped(spark: SparkSession, data_dir: str, fy: int = 2023) -> DataFrame:
    """The earlier report variant that guards on net error, so accuracy can be negative."""
    wh = open_warehouse(spark, data_dir)
    return _best_first(accuracy_report(wh, fy, clamp_on="net_error_pct"))


def negative_accuracy_audit(spark: SparkSession, data_dir: str, fy: int = 2023) -> DataFrame:
    """Customers whose unclamped forecast accuracy is below zero."""
    wh = open_warehouse(spark, data_dir)
    report = accuracy_report(wh, fy, clamp_on="net_error_pct")
    return report.where(F.col("forecast_accuracy_pct") < 0)


def _year_accuracy(fy: int) -> tuple[list, F.Column]:
    """Per-year sums over a multi-year grouping, and that year's accuracy."""
    in_year = F.col("fiscal_year") == fy
    e = F.col("forecast_quantity") - F.col("sold_quantity")
    aggs = [
        F.count_if(in_year).alias(f"_rows_{fy}"),
        F.sum(F.when(in_year, F.col("forecast_quantity"))).alias(f"_t_{fy}"),
        F.sum(F.when(in_year, F.abs(e))).alias(f"_abs_{fy}"),
    ]
    acc = clamped_accuracy(pct_of_forecast(F.col(f"_abs_{fy}"), F.col(f"_t_{fy}")))
    return aggs, acc


def forecast_accuracy_decline(
    spark: SparkSession, data_dir: str, earlier: int = 2022, later: int = 2023
) -> DataFrame:
    """Customers with act_est rows in both years whose accuracy fell, worst drop first.

    Both years are read in one scan and summed in one aggregation with
    per-year conditional sums, instead of two aggregations joined together.
    """
    wh = open_warehouse(spark, data_dir)
    rows = act_est_rows(wh, [earlier, later])
    agg_a, acc_a = _year_accuracy(earlier)
    agg_b, acc_b = _year_accuracy(later)
    sums = rows.groupBy("customer_code").agg(*agg_a, *agg_b)
    sums = sums.where((F.col(f"_rows_{earlier}") > 0) & (F.col(f"_rows_{later}") > 0))
    col_a, col_b = f"forecast_accuracy_pct_{earlier}", f"forecast_accuracy_pct_{later}"
    sums = sums.select("customer_code", acc_a.alias(col_a), acc_b.alias(col_b))
    customers = wh.customers().select("customer_code", "customer", "market")
    report = sums.join(customers, "customer_code").withColumn(
        "forecast_accuracy_change", F.col(col_b) - F.col(col_a)
    )
    return (
        report.where(F.col("forecast_accuracy_change") < 0)
        .select("customer_code", "customer", "market", col_a, col_b, "forecast_accuracy_change")
        .orderBy("forecast_accuracy_change", "customer_code")
    )


def forecast_accuracy_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast accuracy per customer code and fiscal year, a panel for trends."""
    wh = open_warehouse(spark, data_dir)
    sums = act_est_rows(wh).groupBy("customer_code", "fiscal_year").agg(*error_sums())
    acc = clamped_accuracy(pct_of_forecast(F.col("abs_error"), F.col("forecast_quantity")))
    return sums.select(
        "customer_code", "fiscal_year", "sold_quantity", "forecast_quantity", "abs_error",
        acc.alias("forecast_accuracy_pct"),
    )


def forecast_accuracy_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast accuracy per product code and fiscal year, errors summed
    row by row, to find the products whose forecasts miss most."""
    wh = open_warehouse(spark, data_dir)
    sums = act_est_rows(wh).groupBy("product_code", "fiscal_year").agg(*error_sums())
    acc = clamped_accuracy(pct_of_forecast(F.col("abs_error"), F.col("forecast_quantity")))
    return sums.select(
        "product_code", "fiscal_year", "sold_quantity", "forecast_quantity", "net_error", "abs_error",
        acc.alias("forecast_accuracy_pct"),
    )


def forecast_accuracy_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast accuracy per fiscal year and by how many whole months before
    its month the current forecast was loaded: 3 or more, 2, 1, or 0, which
    includes loads during the month and after it.

    Every current forecast counts once, also without a sale; sales without a
    forecast are left out.
    """
    wh = open_warehouse(spark, data_dir)
    sales = current_sales(wh).select(*FEED_KEY, "sold_quantity")
    rows = join_facts(current_forecasts(wh), sales, list(FEED_KEY), "left")
    month, loaded = F.trunc("date", "month"), F.unix_micros("loaded_at")

    def ahead(months: int) -> F.Column:
        return loaded <= F.unix_date(F.add_months(month, -months)).cast("long") * 86_400_000_000

    horizon = F.when(ahead(3), 3).when(ahead(2), 2).when(ahead(1), 1).otherwise(0).cast("int")
    rows = rows.select(
        "fiscal_year", horizon.alias("horizon_months"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("sold_quantity", "forecast_quantity")]
    )
    sums = rows.groupBy("fiscal_year", "horizon_months").agg(F.count(F.lit(1)).alias("n_forecasts"), *error_sums())
    acc = clamped_accuracy(pct_of_forecast(F.col("abs_error"), F.col("forecast_quantity")))
    return sums.withColumn("forecast_accuracy_pct", acc)


def _rolled_up_accuracy(rows: DataFrame, code: str, dimension: DataFrame, group: str) -> DataFrame:
    """Accuracy per dimension attribute: errors are summed per code first
    (map-side), the dimension is joined to one row per code, and the code
    sums are added up per attribute. All measures are sums, so this equals
    summing the rows directly."""
    e = F.col("forecast_quantity") - F.col("sold_quantity")
    per_code = rows.groupBy(code).agg(
        F.sum("sold_quantity").alias("sold_quantity"),
        F.sum("forecast_quantity").alias("forecast_quantity"),
        F.sum(e).alias("net_error"),
        F.sum(F.abs(e)).alias("abs_error"),
    )
    joined = per_code.join(dimension.select(code, group), code)
    sums = joined.groupBy(group).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ["sold_quantity", "forecast_quantity", "net_error", "abs_error"]]
    )
    acc = clamped_accuracy(pct_of_forecast(F.col("abs_error"), F.col("forecast_quantity")))
    return sums.select(group, "sold_quantity", "forecast_quantity", "net_error", "abs_error",
                       acc.alias("forecast_accuracy_pct"))


def forecast_accuracy_by_market(spark: SparkSession, data_dir: str, fy: int = 2023) -> DataFrame:
    """Forecast accuracy of each market, errors summed row by row over its
    customers' rows (orphan customer codes are left out)."""
    wh = open_warehouse(spark, data_dir)
    return _rolled_up_accuracy(act_est_rows(wh, [fy]), "customer_code", wh.customers(), "market")


def forecast_accuracy_by_division(spark: SparkSession, data_dir: str, fy: int = 2023) -> DataFrame:
    """Forecast accuracy of each product division for a fiscal year
    (orphan product codes are left out)."""
    wh = open_warehouse(spark, data_dir)
    return _rolled_up_accuracy(act_est_rows(wh, [fy]), "product_code", wh.products(), "division")


# -- SQL statements of the same results, over the raw tables --------------

_ACT_EST_OUT = "date, fiscal_year, product_code, customer_code, sold_quantity, forecast_quantity"

BUILD_ACT_EST_SQL = with_blocks(["act_est"], f"SELECT {_ACT_EST_OUT} FROM act_est")
ACT_EST_FOR_YEAR_SQL = with_blocks(["act_est"], f"SELECT {_ACT_EST_OUT} FROM act_est WHERE fiscal_year = 2022")

ACT_EST_ROW_BALANCE_SQL = with_blocks(["act_est"], """
SELECT CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE in_sales AND in_forecast) AS BIGINT) AS matched,
       CAST(COUNT(*) FILTER (WHERE in_sales AND NOT in_forecast) AS BIGINT) AS sales_only,
       CAST(COUNT(*) FILTER (WHERE NOT in_sales AND in_forecast) AS BIGINT) AS forecast_only,
       CAST((SELECT COUNT(*) FROM current_sales) AS BIGINT) AS sales_rows,
       CAST((SELECT COUNT(*) FROM current_forecasts) AS BIGINT) AS forecast_rows
FROM act_est
""")

FORECAST_NET_ERROR_SQL = with_blocks(["act_est"], """
SELECT customer_code, CAST(SUM(forecast_quantity - sold_quantity) AS BIGINT) AS net_error
FROM act_est WHERE fiscal_year = 2023 GROUP BY customer_code
""")

_SUMS = """
SELECT customer_code,
       CAST(SUM(sold_quantity) AS BIGINT) AS sold_quantity,
       CAST(SUM(forecast_quantity) AS BIGINT) AS forecast_quantity,
       CAST(SUM(forecast_quantity - sold_quantity) AS BIGINT) AS net_error,
       CAST(SUM(abs(forecast_quantity - sold_quantity)) AS BIGINT) AS abs_error
FROM act_est WHERE fiscal_year = 2023 GROUP BY customer_code
"""

FORECAST_BIAS_SQL = with_blocks(
    ["act_est"],
    f"""
SELECT customer_code, net_error, CAST(abs(net_error) AS BIGINT) AS abs_net_error,
       {pct_of_forecast_sql('net_error', 'forecast_quantity')} AS net_error_pct,
       {pct_of_forecast_sql('abs(net_error)', 'forecast_quantity')} AS abs_net_error_pct,
       100 - {pct_of_forecast_sql('net_error', 'forecast_quantity')} AS forecast_accuracy_net_error,
       100 - {pct_of_forecast_sql('abs(net_error)', 'forecast_quantity')} AS forecast_accuracy_abs_error
FROM sums
""",
    extra=[("sums", _SUMS)],
)


def _report_sql(guard: str, where: str = "TRUE", order: bool = True) -> str:
    tail = "ORDER BY forecast_accuracy_pct DESC NULLS LAST, customer_code" if order else ""
    return with_blocks(
        ["act_est"],
        f"""
SELECT * FROM (
  SELECT p.customer_code, p.sold_quantity, p.forecast_quantity, p.net_error, p.net_error_pct,
         p.abs_error, p.abs_error_pct, c.customer, c.market,
         {clamp_sql('p.' + guard, 'p.abs_error_pct')} AS forecast_accuracy_pct
  FROM pcts p JOIN dim_customer c ON c.customer_code = p.customer_code
) report
WHERE {where}
{tail}
""",
        extra=[
            ("sums", _SUMS),
            ("pcts", f"""
SELECT *, {pct_of_forecast_sql('net_error', 'forecast_quantity')} AS net_error_pct,
          {pct_of_forecast_sql('abs_error', 'forecast_quantity')} AS abs_error_pct
FROM sums"""),
        ],
    )


FORECAST_ACCURACY_SQL = _report_sql("abs_error_pct")
FORECAST_ACCURACY_UNCLAMPED_SQL = _report_sql("net_error_pct")
NEGATIVE_ACCURACY_AUDIT_SQL = _report_sql("net_error_pct", "forecast_accuracy_pct < 0", order=False)

_YEAR_ACC = f"""
SELECT customer_code, fiscal_year,
       {clamp_sql(pct_of_forecast_sql('a', 't'), pct_of_forecast_sql('a', 't'))} AS acc
FROM (
  SELECT customer_code, fiscal_year, SUM(forecast_quantity) AS t,
         SUM(abs(forecast_quantity - sold_quantity)) AS a
  FROM act_est WHERE fiscal_year IN (2022, 2023) GROUP BY customer_code, fiscal_year
) y
"""

FORECAST_ACCURACY_DECLINE_SQL = with_blocks(
    ["act_est"],
    """
SELECT c.customer_code, c.customer, c.market,
       a.acc AS forecast_accuracy_pct_2022, b.acc AS forecast_accuracy_pct_2023,
       b.acc - a.acc AS forecast_accuracy_change
FROM year_acc a
JOIN year_acc b ON b.customer_code = a.customer_code AND a.fiscal_year = 2022 AND b.fiscal_year = 2023
JOIN dim_customer c ON c.customer_code = a.customer_code
WHERE b.acc - a.acc < 0
ORDER BY forecast_accuracy_change, c.customer_code
""",
    extra=[("year_acc", _YEAR_ACC)],
)

FORECAST_ACCURACY_ALL_YEARS_SQL = with_blocks(["act_est"], f"""
SELECT customer_code, fiscal_year, sold_quantity, forecast_quantity, abs_error,
       {clamp_sql(pct_of_forecast_sql('abs_error', 'forecast_quantity'), pct_of_forecast_sql('abs_error', 'forecast_quantity'))}
         AS forecast_accuracy_pct
FROM (
  SELECT customer_code, fiscal_year,
         CAST(SUM(sold_quantity) AS BIGINT) AS sold_quantity,
         CAST(SUM(forecast_quantity) AS BIGINT) AS forecast_quantity,
         CAST(SUM(abs(forecast_quantity - sold_quantity)) AS BIGINT) AS abs_error
  FROM act_est GROUP BY customer_code, fiscal_year
) s
""")


def _by_attribute_sql(dimension: str, code: str, attribute: str) -> str:
    acc = clamp_sql(pct_of_forecast_sql("abs_error", "forecast_quantity"), pct_of_forecast_sql("abs_error", "forecast_quantity"))
    return with_blocks(["act_est"], f"""
SELECT {attribute}, sold_quantity, forecast_quantity, net_error, abs_error, {acc} AS forecast_accuracy_pct
FROM (
  SELECT d.{attribute},
         CAST(SUM(a.sold_quantity) AS BIGINT) AS sold_quantity,
         CAST(SUM(a.forecast_quantity) AS BIGINT) AS forecast_quantity,
         CAST(SUM(a.forecast_quantity - a.sold_quantity) AS BIGINT) AS net_error,
         CAST(SUM(abs(a.forecast_quantity - a.sold_quantity)) AS BIGINT) AS abs_error
  FROM act_est a JOIN {dimension} d ON d.{code} = a.{code}
  WHERE a.fiscal_year = 2023
  GROUP BY d.{attribute}
) s
""")


FORECAST_ACCURACY_BY_MARKET_SQL = _by_attribute_sql("dim_customer", "customer_code", "market")
FORECAST_ACCURACY_BY_DIVISION_SQL = _by_attribute_sql("dim_product", "product_code", "division")

FORECAST_ACCURACY_BY_PRODUCT_SQL = with_blocks(["act_est"], f"""
SELECT product_code, fiscal_year, sold_quantity, forecast_quantity, net_error, abs_error,
       {clamp_sql(pct_of_forecast_sql('abs_error', 'forecast_quantity'), pct_of_forecast_sql('abs_error', 'forecast_quantity'))}
         AS forecast_accuracy_pct
FROM (
  SELECT product_code, fiscal_year,
         CAST(SUM(sold_quantity) AS BIGINT) AS sold_quantity,
         CAST(SUM(forecast_quantity) AS BIGINT) AS forecast_quantity,
         CAST(SUM(forecast_quantity - sold_quantity) AS BIGINT) AS net_error,
         CAST(SUM(abs(forecast_quantity - sold_quantity)) AS BIGINT) AS abs_error
  FROM act_est GROUP BY product_code, fiscal_year
) s
""")

FORECAST_ACCURACY_BY_HORIZON_SQL = with_blocks(
    ["current_sales", "current_forecasts"],
    f"""
SELECT fiscal_year, horizon_months, COUNT(*) AS n_forecasts, CAST(SUM(sold) AS BIGINT) AS sold_quantity,
       CAST(SUM(forecast) AS BIGINT) AS forecast_quantity, CAST(SUM(forecast - sold) AS BIGINT) AS net_error,
       CAST(SUM(abs(forecast - sold)) AS BIGINT) AS abs_error,
       {clamp_sql(pct_of_forecast_sql('SUM(abs(forecast - sold))', 'SUM(forecast)'), pct_of_forecast_sql('SUM(abs(forecast - sold))', 'SUM(forecast)'))} AS forecast_accuracy_pct
FROM graded GROUP BY fiscal_year, horizon_months
""",
    extra=[("graded", """
SELECT f.fiscal_year, COALESCE(s.sold_quantity, 0) AS sold, COALESCE(f.forecast_quantity, 0) AS forecast,
       CASE WHEN f.loaded_at <= f.date - INTERVAL 3 MONTH THEN 3 WHEN f.loaded_at <= f.date - INTERVAL 2 MONTH THEN 2
            WHEN f.loaded_at <= f.date - INTERVAL 1 MONTH THEN 1 ELSE 0 END AS horizon_months
FROM current_forecasts f
LEFT JOIN current_sales s ON s.date = f.date AND s.product_code = f.product_code AND s.customer_code = f.customer_code
""")],
)
