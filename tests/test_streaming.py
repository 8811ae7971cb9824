"""Streaming jobs on small feeds built by the tests.

The feed rows below are made up for the tests. They include a correction
(same key, later load), an exact replay, a tie on loaded_at, a NULL
quantity, a row older than what is already stored arriving in a later
file, and a forecast-only key.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from salescope.sources.warehouse import SCHEMAS
from salescope.streaming.act_est_sync import read_synced, start_act_est_sync
from salescope.streaming.sales_load import read_loaded, start_sales_load

UTC = dt.timezone.utc


def ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2022, 1, day, hour, tzinfo=UTC)


D1, D2 = dt.date(2021, 8, 1), dt.date(2021, 9, 1)

SALES_FILES = [
    [  # first file
        (D1, 2021, "P1", 1, 10, ts(1)),
        (D2, 2022, "P1", 1, 5, ts(1)),
        (D2, 2022, "P2", 2, None, ts(1)),
    ],
    [  # second file: a correction, a replay and a tie
        (D1, None, "P1", 1, 12, ts(2)),
        (D1, None, "P1", 1, 12, ts(2)),
        (D2, 2022, "P2", 2, -3, ts(1)),
    ],
    [  # third file: an older version that must lose
        (D1, 2021, "P1", 1, 99, ts(1, 1)),
    ],
]
FORECAST_FILES = [
    [(D1, 2021, "P1", 1, 11, ts(1)), (D2, 2022, "P9", 9, 7, ts(1))],
    [(D2, 2022, "P9", 9, None, ts(3))],
]


def test_sync_equals_rebuild_across_restarts(spark, scratch):
    base = os.path.join(scratch, "sync")
    sales_in, fc_in = os.path.join(base, "sales"), os.path.join(base, "fc")
    table, progress = os.path.join(base, "table"), os.path.join(base, "progress")
    os.makedirs(sales_in)
    os.makedirs(fc_in)
    schema_s, schema_f = SCHEMAS["fact_sales_monthly"], SCHEMAS["fact_forecast_monthly"]
    # Run after each arriving file, restarting the query every time.
    for i in range(3):
        spark.createDataFrame(SALES_FILES[i], schema_s).coalesce(1).write.mode("append").parquet(sales_in)
        if i < len(FORECAST_FILES):
            spark.createDataFrame(FORECAST_FILES[i], schema_f).coalesce(1).write.mode("append").parquet(fc_in)
        start_act_est_sync(spark, sales_in, fc_in, table, progress).awaitTermination()
    # A run with nothing new changes nothing.
    start_act_est_sync(spark, sales_in, fc_in, table, progress).awaitTermination()
    got = sorted(tuple(r) for r in read_synced(spark, table).collect())
    assert got == [
        (D1, 2021, "P1", 1, 12, 11),
        (D2, 2022, "P1", 1, 5, 0),
        (D2, 2022, "P2", 2, -3, 0),
        (D2, 2022, "P9", 9, 0, 0),
    ]


def test_sync_in_one_batch_gives_the_same_table(spark, scratch):
    base = os.path.join(scratch, "sync_once")
    sales_in, fc_in = os.path.join(base, "sales"), os.path.join(base, "fc")
    all_sales = [r for f in SALES_FILES for r in f]
    all_fc = [r for f in FORECAST_FILES for r in f]
    spark.createDataFrame(all_sales, SCHEMAS["fact_sales_monthly"]).write.parquet(sales_in)
    spark.createDataFrame(all_fc, SCHEMAS["fact_forecast_monthly"]).write.parquet(fc_in)
    table, progress = os.path.join(base, "table"), os.path.join(base, "progress")
    start_act_est_sync(spark, sales_in, fc_in, table, progress, max_files_per_trigger=100).awaitTermination()
    got = sorted(tuple(r) for r in read_synced(spark, table).collect())
    assert got[0] == (D1, 2021, "P1", 1, 12, 11)
    assert (D2, 2022, "P2", 2, -3, 0) in got
    assert len(got) == 4


def test_sales_load_keeps_current_rows(spark, scratch):
    base = os.path.join(scratch, "load")
    feed, table = os.path.join(base, "feed"), os.path.join(base, "table")
    progress, quarantine = os.path.join(base, "progress"), os.path.join(base, "quarantine")
    schema = SCHEMAS["fact_sales_monthly"]
    for rows in SALES_FILES + [[(None, None, "P1", 1, 1, ts(5))]]:  # last row lacks its date
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(feed)
        start_sales_load(spark, feed, table, progress, quarantine).awaitTermination()
    got = {(r.date, r.product_code, r.customer_code): (r.fiscal_year, r.sold_quantity) for r in read_loaded(spark, table).collect()}
    assert got == {
        (D1, "P1", 1): (2021, 12),
        (D2, "P1", 1): (2022, 5),
        (D2, "P2", 2): (2022, -3),
    }
    assert spark.read.parquet(quarantine).where(F.col("date").isNull()).count() == 1
