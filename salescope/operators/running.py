"""Running totals over a whole table without one task that sorts it."""

from __future__ import annotations

from decimal import Decimal, localcontext
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Buckets for each doubling of a value. All decimals together fall into a few thousand buckets.
BUCKETS_PER_DOUBLING = 32


def share_above(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out``: the percentage of the total that strictly larger values hold.

    ``value`` is a decimal column; only values above 0 count, in the total
    as well. ``out`` is NULL when there are none. Equal values get equal
    shares.

    Equal values are added up first. Their sums fall into buckets by
    magnitude, whose totals (a few thousand rows, however large the table)
    are run up on the driver; within a bucket a window adds up what lies
    above each value. ``df`` is read three times, so pass a snapshot if it is
    expensive.
    """
    amount = F.col(value)
    dtype = dict(df.dtypes)[value]
    bucket = F.floor(F.log2(amount.cast("double")) * BUCKETS_PER_DOUBLING)
    sums = df.where(amount > 0).groupBy(value).agg(F.sum(value).alias("_sum")).withColumn("_bucket", bucket)
    per_bucket = sorted(sums.groupBy("_bucket").agg(F.sum("_sum")).collect(), reverse=True)
    with localcontext(prec=38):
        upto = list(accumulate((total for _, total in per_bucket), initial=Decimal(0)))
    above = df.sparkSession.createDataFrame(
        [(bucket, before) for (bucket, _), before in zip(per_bucket, upto)], f"_bucket long, _before {dtype}"
    )
    higher = Window.partitionBy("_bucket").orderBy(amount.desc()).rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum("_sum").over(higher), F.lit(0))
    sums = sums.join(F.broadcast(above), "_bucket").select(F.col(value).alias("_value"), (F.col("_before") + within).alias("_above"))
    total = F.lit(upto[-1]).cast("double")
    higher_sum = F.when(amount > 0, F.col("_above")).otherwise(F.lit(upto[-1]).cast(dtype))
    share = F.when(total > 0, higher_sum.cast("double") * 100 / total)
    return df.join(sums, amount == F.col("_value"), "left").withColumn(out, share).drop("_value", "_above")
