"""Estimates with stated error bounds for very large logs.

Quantiles use a log-bucket histogram: every value is replaced by the centre of
its bucket, whose edges grow by a factor (1 + a) / (1 - a), so the centre is
within relative error ``a`` of every value in the bucket (0 stays 0 and signs
are kept). The histogram is a grouped count, distributed like any aggregate,
and its size depends only on ``a`` and the range of values, never on the
number of rows, so the final ranking runs over a small, bounded table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.events import known_type_filter
from ledgerline.operators.activation import PERCENTILE_COLUMNS, PERCENTILES, first_debit_samples
from ledgerline.operators.balances import current_balances


def bucket_centre(value: Column, relative_error: float) -> Column:
    """The log-bucket centre standing in for ``value``; 0 for 0, null for null."""
    gamma = (1 + relative_error) / (1 - relative_error)
    mag = F.abs(value)
    index = F.ceil(F.log(mag) / F.lit(math.log(gamma)))
    centre = F.lit(2.0) * F.pow(F.lit(gamma), index) / F.lit(gamma + 1)
    return F.when(value == 0, F.lit(0.0)).otherwise(F.signum(value) * centre)


def relative_quantiles(samples: DataFrame, column: str, points=PERCENTILES, names=PERCENTILE_COLUMNS,
                       relative_error: float = 0.005) -> DataFrame:
    """Linearly interpolated percentiles within ``relative_error`` of the exact ones.

    Exactly one row; nulls when there are no (non-null) samples.
    """
    hist = (samples.where(F.col(column).isNotNull())
            .groupBy(bucket_centre(F.col(column).cast("double"), relative_error).alias("v"))
            .agg(F.count(F.lit(1)).alias("c")))
    ranked = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy()
    h = (hist.withColumn("cum", F.sum("c").over(ranked))
         .withColumn("n", F.sum("c").over(whole)))
    aggs = []
    for i, p in enumerate(points):
        pos = F.lit(p) * (F.col("n") - 1)
        k = F.floor(pos)
        aggs += [F.min_by("v", F.when(F.col("cum") > k, F.col("cum"))).alias(f"lo{i}"),
                 F.min_by("v", F.when(F.col("cum") > k + 1, F.col("cum"))).alias(f"hi{i}"),
                 F.first(pos - k).alias(f"f{i}")]
    row = h.agg(*aggs)
    outs = []
    for i, name in enumerate(names):
        lo, hi, f = F.col(f"lo{i}"), F.coalesce(F.col(f"hi{i}"), F.col(f"lo{i}")), F.col(f"f{i}")
        outs.append(F.when(f == 0, lo).otherwise(lo + f * (hi - lo)).cast("double").alias(name))
    return row.select(*outs)


def approx_activation_latency(events: DataFrame, relative_error: float = 0.005) -> DataFrame:
    """Activation latency percentiles (creation to first debit) within a relative error."""
    return relative_quantiles(first_debit_samples(events), "hours", relative_error=relative_error)


def approx_balance_quantiles(events: DataFrame, relative_error: float = 0.005) -> DataFrame:
    """1st, 50th and 99th percentile of current balances within a relative error."""
    return relative_quantiles(current_balances(events), "balance", points=(0.01, 0.5, 0.99),
                              names=("p01", "p50", "p99"), relative_error=relative_error)


def approx_heavy_accounts(events: DataFrame, share: float = 0.01, relative_error: float = 0.01) -> DataFrame:
    """Accounts carrying at least ``share`` of all known-type rows with an account.

    One pass with a frequent-items sketch, which tracks a fixed number of
    accounts however many there are. It overstates a count by at most
    3.5 / tracked of all rows, so ``tracked`` is set to keep that within
    ``relative_error`` of the smallest count reported. No heavy account is missed.
    """
    tracked = math.ceil(3.5 / (share * relative_error))
    most = math.ceil(1 / (share * (1 - relative_error)))
    sketched = (events.where(known_type_filter() & F.col("accountId").isNotNull())
                .agg(F.count(F.lit(1)).alias("_n"),
                     F.expr(f"approx_top_k(accountId, {most}, {tracked})").alias("_top")))
    return (sketched.select("_n", F.inline("_top").alias("accountId", "_rows"))
            .where(F.col("_rows") >= F.lit(share) * F.col("_n"))
            .select("accountId", F.col("_rows").cast("double").alias("estimatedRows")))
