"""The packed feed version keeps the winner rule exactly.

Rows are made up for the test: quantities at both ends of bigint, NULL,
zero and negative; load times at both ends of Spark's timestamp range,
around the epoch, and shared by several versions of one key.
"""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from salescope.sources.feeds import FEED_KEY, latest_per_key, pack_version, unpack_version

UTC = dt.timezone.utc
#: Load times in microseconds from the epoch: 0001-01-01, just before and at
#: the epoch, an ordinary instant, and the last microsecond of 9999.
MICROS = [-62135596800000000, -1, 0, 1678012200000001, 253402300799999999]
QUANTITIES = [None, -(2**63), -1, 0, 1, 2**63 - 1]


@pytest.fixture(scope="module")
def versions(spark):
    rows = [(m, q) for m in MICROS for q in QUANTITIES]
    df = spark.createDataFrame(rows, "micros bigint, quantity bigint")
    packed = df.select("micros", "quantity", pack_version(F.timestamp_micros("micros"), F.col("quantity")).alias("packed"))
    back_t, back_q = unpack_version(F.col("packed"))
    return packed.select(
        "micros", "quantity", "packed", F.unix_micros(back_t).alias("back_micros"), back_q.alias("back_q")
    ).collect()


def test_round_trip_is_exact(versions):
    assert len(versions) == len(MICROS) * len(QUANTITIES)
    for r in versions:
        assert (r.back_micros, r.back_q) == (r.micros, r.quantity)


def test_order_is_load_time_then_quantity_with_null_lowest(versions):
    def rule(r):
        return (r.micros, -1 if r.quantity is None else 0, r.quantity or 0)

    for a, b in itertools.combinations(versions, 2):
        assert (a.packed < b.packed) == (rule(a) < rule(b))
        assert (a.packed == b.packed) == (rule(a) == rule(b))


def test_latest_per_key_equals_struct_max(spark):
    t1 = dt.datetime(2022, 5, 1, tzinfo=UTC)
    t2 = dt.datetime(2022, 6, 1, tzinfo=UTC)
    day = dt.date(2022, 4, 1)
    rows = [
        (day, "A", 1, 5, t1), (day, "A", 1, 7, t1), (day, "A", 1, None, t2),  # later NULL wins over earlier values
        (day, "B", 1, None, t1), (day, "B", 1, 3, t1),  # tie on time: a value beats NULL
        (day, "C", 2, -4, t2), (day, "C", 2, -9, t2), (day, "C", 2, -4, t2),  # tie on time: larger wins, replays kept once
        (day, "D", 2, None, t1),
        (day, "E", 3, 2**63 - 1, t1), (day, "E", 3, -(2**63), t2),
    ]
    df = spark.createDataFrame(rows, "date date, product_code string, customer_code bigint, sold_quantity bigint, loaded_at timestamp")
    got = latest_per_key(df, "sold_quantity").select(*FEED_KEY, "sold_quantity", "loaded_at")
    want = df.groupBy(*FEED_KEY).agg(F.max(F.struct("loaded_at", "sold_quantity")).alias("w")).select(
        *FEED_KEY, F.col("w.sold_quantity").alias("sold_quantity"), F.col("w.loaded_at").alias("loaded_at")
    )
    assert sorted(got.collect()) == sorted(want.collect())
    assert {r.product_code: r.sold_quantity for r in got.collect()} == {
        "A": None, "B": 3, "C": -4, "D": None, "E": -(2**63),
    }


def test_winners_are_read_without_unpacking_them(spark):
    """Arithmetic on 38 digits is slow, so it orders versions and does nothing else; rows are aggregated by hashing all the same."""
    rows = spark.range(9).selectExpr("current_date() date", "'a' product_code", "id customer_code", "id sold_quantity", "now() loaded_at")
    plan = latest_per_key(rows, "sold_quantity")._jdf.queryExecution().executedPlan().toString()
    assert "pmod" not in plan and "HashAggregate" in plan and "SortAggregate" not in plan
