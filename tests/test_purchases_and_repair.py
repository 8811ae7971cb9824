"""Laws of forecast ranges, of the customer master and of table repairs."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from salescope.plans import purchases
from salescope.plans.act_est_changes import repair_act_est
from salescope.plans.demand import forecast_ranges
from salescope.plans.dimensions import customer_master
from salescope.plans.forecast import act_est_rows
from salescope.plans.purchases import implausible_sales, products_bought_together
from salescope.sources.tables import StoredTable
from salescope.sources.warehouse import SCHEMAS, open_warehouse
from tests.compare import spark_rows


@pytest.mark.parametrize("warehouse", ["sf0.01", "odd"])
def test_sales_hit_nine_ranges_in_ten(spark, data_root, warehouse):
    rows = forecast_ranges(spark, os.path.join(data_root, warehouse)).collect()
    hit = sum(r.low_quantity <= r.sold_quantity <= r.high_quantity for r in rows) / len(rows)
    assert 0.85 <= hit <= 0.97
    assert sum(r.high_quantity - r.low_quantity for r in rows) <= 2 * sum(r.forecast_quantity for r in rows)
    assert all(0 <= r.low_quantity <= r.high_quantity < 1e12 for r in rows) and len({r[:3] for r in rows}) == len(rows)


def test_later_sales_change_no_range(spark, data_root, scratch):
    folder, changed = os.path.join(data_root, "sf0.001"), f"{scratch}/later-sales-of-ranges"
    later = F.when(F.col("date") >= F.lit(dt.date(2023, 9, 1)), F.col("sold_quantity") * 2 + 7).otherwise(F.col("sold_quantity"))
    spark.read.parquet(f"{folder}/fact_sales_monthly.parquet").withColumn("sold_quantity", later).write.parquet(f"{changed}/fact_sales_monthly.parquet")
    spark.read.parquet(f"{folder}/fact_forecast_monthly.parquet").write.parquet(f"{changed}/fact_forecast_monthly.parquet")
    before, after = ({r[:6] for r in spark_rows(forecast_ranges(spark, place))} for place in (folder, changed))
    assert before == after and before


def test_spellings_of_a_name_are_one_customer(spark, scratch):
    """Made-up names: letter case, no-break and doubled spaces, ties between spellings, and names without a letter."""
    names = {7: "Acme  Stores", 3: "ACME stores", 5: "acme Stores ", 9: "Acme Stores Ltd", 1: " ", 2: "　", 4: "Ärger", 6: "ärger", 8: "Arger"}
    rows = [(name, code) for code, name in names.items()]
    table = spark.createDataFrame(rows, "customer string, customer_code bigint")
    for field in SCHEMAS["dim_customer"].fields:
        if field.name not in table.columns:
            table = table.withColumn(field.name, F.lit("x").cast(field.dataType))
    table.write.parquet(f"{scratch}/names/dim_customer.parquet")
    found = {r.customer_code: tuple(r)[1:] for r in customer_master(spark, f"{scratch}/names").collect()}
    want = {7: (3, "ACME stores", 3), 3: (3, "ACME stores", 3), 5: (3, "ACME stores", 3), 9: (9, "Acme Stores Ltd", 1), 1: (1, "", 1), 2: (2, "", 1)}
    want |= {4: (4, "Ärger", 2), 6: (4, "Ärger", 2), 8: (8, "Arger", 1)}
    assert found == {code: (names[code], *rest) for code, rest in want.items()}


def test_a_repaired_table_equals_its_feeds(spark, data_root, scratch):
    """Made-up drift: one month lacks a row, one has a wrong quantity, and one is unknown to the feeds."""
    wh = open_warehouse(spark, os.path.join(data_root, "sf0.001"))
    right = act_est_rows(wh)
    months = [r.date for r in right.select("date").distinct().orderBy("date").limit(3).collect()]
    lost = right.where(F.col("date") == F.lit(months[0])).orderBy("product_code", "customer_code").first()
    is_lost = (F.col("date") == F.lit(months[0])) & (F.col("product_code") == lost.product_code) & (F.col("customer_code") == lost.customer_code)
    drifted = right.where(~is_lost).withColumn("sold_quantity", F.when(F.col("date") == F.lit(months[1]), F.col("sold_quantity") + 1).otherwise(F.col("sold_quantity")))
    extra = spark.createDataFrame([(dt.date(2031, 1, 1), 2031, "gone", 1, 2, 3)], right.schema)
    path = f"{scratch}/repaired"
    table = StoredTable.create(spark, path, drifted.union(extra), "act_est")

    def files() -> dict[str, list[str]]:
        return {folder.name: sorted(f.name for f in folder.glob("*.parquet")) for folder in Path(path).glob("fiscal_year=*/date=*")}

    before = files()
    actions = {r.date: r.action for r in repair_act_est(table, wh).collect()}
    assert actions == {months[0]: "insert", months[1]: "update", dt.date(2031, 1, 1): "delete"}
    after = files()
    assert {name for name in before if before[name] != after.get(name)} == {f"date={month}" for month in actions}
    assert not after.get("date=2031-01-01")
    assert sorted(spark_rows(table.read())) == sorted(spark_rows(right))
    assert repair_act_est(table, wh).count() == 0 and files() == after


def test_what_the_largest_customers_buy_is_not_paired(spark, scratch, monkeypatch):
    """Made-up purchases: customer 0 buys all 60 names, others fewer; pairs are counted by hand."""
    baskets = {c: {n for n in range(60) if c == 0 or (n * 7 + c) % (c + 1) < 2} for c in range(14)}
    n_all = sum(map(bool, baskets.values()))
    month, loaded = dt.date(2023, 3, 1), dt.datetime(2023, 4, 1, tzinfo=dt.timezone.utc)
    sales = [(month, 2023, f"P{n}", c, 1, loaded) for c, names in baskets.items() for n in names]
    spark.createDataFrame(sales, SCHEMAS["fact_sales_monthly"]).write.parquet(f"{scratch}/baskets/fact_sales_monthly.parquet")
    products = [(f"P{n}", "d", "s", "c", f"name {n}", "v") for n in range(60)]
    spark.createDataFrame(products, SCHEMAS["dim_product"]).write.parquet(f"{scratch}/baskets/dim_product.parquet")
    paired, pairs_within = [], purchases._pairs_within_customers

    def in_small_parts(rows):
        paired.extend(r.customer_code for r in rows.select("customer_code").distinct().collect())
        return pairs_within(rows, part=4)

    monkeypatch.setattr(purchases, "_pairs_within_customers", in_small_parts)
    found = {tuple(r)[:5] for r in products_bought_together(spark, f"{scratch}/baskets").collect()}
    buyers = {f"name {n}": {c for c, names in baskets.items() if n in names} for n in range(60)}
    want = {(a, b, len(x), len(y), len(x & y)) for a, x in buyers.items() for b, y in buyers.items() if a < b}
    assert found == {row for row in want if row[4] >= 5 and row[4] * n_all > row[2] * row[3]} and found
    assert len(paired) == n_all - 4 and 0 not in paired


def test_no_plan_pairs_all_rows(spark, data_root):
    for job in (products_bought_together, implausible_sales):
        plan = job(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
        assert "Cartesian" not in plan and "NestedLoop" not in plan
