"""Laws of the trend jobs and of the demand forecast, typed changes of stored tables, and plans that sum before they join."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salescope.operators.running import share_above
from salescope.plans import rankings, trends
from salescope.plans.act_est_changes import InvalidDate, fill_missing_quantities, insert_typed_rows
from salescope.plans.demand import demand_forecast
from salescope.sources.tables import StoredTable
from salescope.sources.warehouse import SCHEMAS
from salescope.streaming.net_sales_summary import read_summary, start_net_sales_summary
from tests.compare import spark_rows

UTC = dt.timezone.utc


def test_equal_values_get_equal_shares(spark):
    """Made-up amounts: ties, values that differ in the last place, zero, and a loss."""
    values = ["40", "40", "0.000001", "0.000002", "10", "0", "-5", "9999999999999999999999.000001", "9999999999999999999999.000002"]
    df = spark.createDataFrame([(k, Decimal(v)) for k, v in enumerate(values)], "k int, v decimal(38,6)")
    found = {r.v: r.share for r in share_above(df, "v", "share").collect()}
    total = sum(Decimal(v) for v in values if Decimal(v) > 0)
    for v in map(Decimal, values):
        assert found[v] == pytest.approx(float(100 * sum(Decimal(o) for o in values if Decimal(o) > max(v, 0)) / total))
    assert len(found) == len(set(values)) and share_above(df.where("v < 0"), "v", "share").first().share is None


def test_parts_add_up(spark, data_root):
    folder = os.path.join(data_root, "odd")
    for r in trends.net_sales_bridge(spark, folder).collect():
        parts = float(r.net_sales_earlier + r.products_gained + r.products_lost) + r.volume_effect + r.price_effect
        assert parts == pytest.approx(float(r.net_sales_later), abs=1e-3)
    for r in trends.sales_restatement(spark, folder).collect():
        assert r.gross_sales_now == r.gross_sales_at_close + r.late_sales + r.corrections
    classes = trends.product_abc_classes(spark, folder).orderBy(F.desc("net_sales")).collect()
    assert classes[0].abc_class == "A" and all(r.abc_class == "C" for r in classes if r.net_sales <= 0)


@pytest.mark.parametrize("warehouse", ["sf0.01", "odd"])
def test_forecast_is_no_worse_than_the_planners(spark, data_root, warehouse):
    rows = demand_forecast(spark, os.path.join(data_root, warehouse)).collect()
    assert sum(abs(r.predicted_quantity - r.sold_quantity) for r in rows) <= sum(abs(r.forecast_quantity - r.sold_quantity) for r in rows)
    assert all(0 <= r.predicted_quantity < 1e9 for r in rows) and len({r[:3] for r in rows}) == len(rows)


def test_later_rows_change_no_prediction(spark, data_root, scratch):
    """All later sales are doubled and all forecasts are left out."""
    folder, changed = os.path.join(data_root, "sf0.001"), f"{scratch}/later-sales"
    sales = spark.read.parquet(f"{folder}/fact_sales_monthly.parquet")
    later = F.col("date") >= F.lit(dt.date(2023, 9, 1))
    sales.withColumn("sold_quantity", F.when(later, F.col("sold_quantity") * 2 + 7).otherwise(F.col("sold_quantity"))).write.parquet(f"{changed}/fact_sales_monthly.parquet")
    spark.read.parquet(f"{folder}/fact_forecast_monthly.parquet").limit(0).write.parquet(f"{changed}/fact_forecast_monthly.parquet")
    before, after = ({r[:4] for r in spark_rows(demand_forecast(spark, place))} for place in (folder, changed))
    assert before == after and before


def test_typed_changes(spark, scratch):
    """Made-up rows: one key lacks its forecast, one its sale; dates are typed as text."""
    d, loaded = dt.date(2022, 9, 1), dt.datetime(2022, 10, 1, tzinfo=UTC)
    start = [(d, 2023, "P1", 1, 5, None), (d, 2023, "P2", 1, None, 7), (dt.date(2022, 8, 1), 2022, "P1", 1, 3, 3)]
    act_est = StoredTable.create(spark, f"{scratch}/typed/act_est", spark.createDataFrame(start, "date date, fiscal_year int, product_code string, customer_code bigint, sold_quantity bigint, forecast_quantity bigint"))
    columns = "date date, fiscal_year int, product_code string, customer_code bigint, {} bigint, loaded_at timestamp"
    feeds = {
        measure: StoredTable.create(spark, f"{scratch}/typed/{measure}", spark.createDataFrame([(d, 2023, "P1", 1, 5, loaded)], columns.format(measure)))
        for measure in ("sold_quantity", "forecast_quantity")
    }

    def typed(measure: str, *rows: tuple):
        return feeds[measure], spark.createDataFrame(rows, f"date string, product_code string, customer_code bigint, {measure} bigint"), measure

    def tables() -> list[list[tuple]]:
        return [sorted(map(str, table.read().drop("loaded_at").collect())) for table in (act_est, *feeds.values())]

    before = tables()
    for wrong in ("2030-02-30", "2030-9-1", "1 May", None):
        with pytest.raises(InvalidDate):
            insert_typed_rows(act_est, [typed("sold_quantity", ("2022-09-01", "P9", 1, 1)), typed("forecast_quantity", ("2022-09-01", "P9", 1, 1), (wrong, "P1", 1, 1))])
    assert tables() == before
    fill_missing_quantities(act_est)
    sale, forecast = typed("sold_quantity", ("2022-09-01", "P2", 1, 9), ("2030-09-01", "new", 2, 89)), typed("forecast_quantity", ("2030-09-01", "new", 2, 104))
    insert_typed_rows(act_est, [forecast, sale])
    after = tables()
    insert_typed_rows(act_est, [sale])
    fill_missing_quantities(act_est)
    insert_typed_rows(act_est, [forecast])
    assert tables() == after
    assert sorted(tuple(r)[2:] for r in act_est.read().collect()) == [("P1", 1, 3, 3), ("P1", 1, 5, 0), ("P2", 1, 9, 7), ("new", 2, 89, 104)]
    assert sorted((r.product_code, r.fiscal_year, r.sold_quantity) for r in feeds["sold_quantity"].read().collect()) == [("P1", 2023, 5), ("P2", 2023, 9), ("new", 2031, 89)]


def test_summary_takes_corrections_back(spark, scratch, data_root):
    """A later file corrects one key; its month alone is written again, and the old quantity no longer counts."""
    folder, feed = f"{scratch}/summary", f"{scratch}/summary-feed"
    warehouse = os.path.join(data_root, "sf0.001")
    sales = spark.read.parquet(f"{warehouse}/fact_sales_monthly.parquet").where("date >= '2022-01-01' and date < '2022-04-01'")
    sales.coalesce(1).write.parquet(feed)
    start_net_sales_summary(spark, feed, warehouse, folder).awaitTermination()
    first = read_summary(spark, folder)
    units = {r.date: r.n for r in first.where("level = 'product'").groupBy("date").agg(F.sum("sold_quantity").alias("n")).collect()}
    key = net_sold(spark, warehouse)
    files = {f for f in first.inputFiles() if f"date={key.date}" not in f}
    spark.createDataFrame([(key.date, None, key.product_code, key.customer_code, key.sold_quantity - 3, dt.datetime(2025, 1, 1, tzinfo=UTC))], SCHEMAS["fact_sales_monthly"]).write.mode("append").parquet(feed)
    start_net_sales_summary(spark, feed, warehouse, folder).awaitTermination()
    second = read_summary(spark, folder)
    assert {f for f in second.inputFiles() if f"date={key.date}" not in f} == files
    for level in ("product", "customer"):
        now = {r.date: r.n for r in second.where(F.col("level") == level).groupBy("date").agg(F.sum("sold_quantity").alias("n")).collect()}
        assert now == units | {key.date: units[key.date] - 3}


def net_sold(spark, warehouse: str):
    from salescope.plans.waterfall import net_sales

    return net_sales(spark, warehouse).where("date = '2022-02-01' and sold_quantity > 3").orderBy("product_code", "customer_code").first()


def test_rankings_sum_before_they_join_dimensions(spark, data_root):
    """With broadcasts off, the sales side of every join to a dimension comes from a sum per customer and product code."""
    folder = os.path.join(data_root, "sf0.001")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        for job in (rankings.top_markets_by_net_sales, rankings.top_customers_by_net_sales, rankings.top_products_by_net_sales, rankings.top_markets_per_region, rankings.top_products_per_division):
            checked = 0
            plan = job(spark, folder)._jdf.queryExecution().optimizedPlan().toString().split("\n")

            def depth(line: str) -> int:
                return len(line) - len(line.lstrip(" :+-"))

            # Walk up from each dimension scan to the join above it: a sum must lie between that join and the sales.
            for k, line in enumerate(plan):
                if "Relation" in line and ("division#" in line or "platform#" in line):
                    join = next(j for j in range(k - 1, -1, -1) if "Join" in plan[j] and depth(plan[j]) < depth(line))
                    other = next(j for j in range(join + 1, len(plan)) if depth(plan[j]) == depth(plan[join]) + 3)
                    below = "\n".join(plan[other:k])
                    assert "Aggregate [" in below, (job.__name__, "\n".join(plan))
                    checked += 1
            assert checked
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
