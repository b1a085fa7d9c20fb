"""Exact percentiles computed as distributed ranking.

Spark's ``percentile`` aggregate keeps a map of every distinct value and
merges all of them in the one task that owns the group, so a global
percentile over a large table funnels every distinct value through a single
task. Here the same result is computed in steps that each stay distributed:

1. Count each distinct value per group (a map-side combined count).
2. Give each distinct value an order bucket: ``floor(log2|v| * 2**bits)``
   with the sign folded in. The bucket never decreases as the value grows,
   so every value of an earlier bucket is smaller than every value of a later
   one. A group has at most ``2**bits`` buckets per power of two of its
   range, however many rows it has.
3. A window over the per-bucket totals of a group gives each bucket the
   number of samples in its earlier buckets, and the group's sample count.
4. A window per (group, bucket) over its distinct values gives each value
   the ranks it occupies.
5. The values at the two ranks around each requested position are
   interpolated as ``percentile`` does: position ``p * (n - 1)``, weights
   from its distance to the neighbouring ranks.

The widest step sorts one bucket's distinct values; a bucket spans a
relative width of about 0.07% with the default ``bits``, so for values on a
fixed grid (such as whole seconds) it holds a bounded number of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bucket ids of negative and positive values sit this far either side of 0,
# well beyond the largest log-scale step (about 1100 * 2**bits).
_SIGN_OFFSET = 2 ** 40


def order_bucket(value: Column, bits: int = 10) -> Column:
    """A log-scale bucket id that never decreases as ``value`` grows.

    0 for zero; NaN and infinities share the outermost buckets. The id is
    never null, so joins on it add no null filter that would make the two
    uses of the counted values differ and stop Spark from reusing them.
    ``bits`` may be 0 to 24, which keeps every step far inside the sign offset.
    """
    if not 0 <= bits <= 24:
        raise ValueError(f"bits must be between 0 and 24, got {bits}")
    magnitude = F.log2(F.abs(value))
    step = F.floor(F.least(F.greatest(magnitude, F.lit(-1100.0)), F.lit(1100.0)) * F.lit(float(2 ** bits)))
    bucket = (F.when(value < 0, F.lit(-_SIGN_OFFSET) - step)
              .when(value > 0, F.lit(_SIGN_OFFSET) + step))
    return F.coalesce(bucket, F.lit(0)).cast("long")


def exact_percentiles_by(samples: DataFrame, keys: list[str], column: str, points, names,
                         bits: int = 10, weight: str | None = None) -> DataFrame:
    """Exact linearly interpolated percentiles of ``column`` per group of ``keys``.

    Nulls are skipped. With ``keys`` empty the result is exactly one row (all
    nulls when there are no samples); otherwise one row per group that has a
    non-null sample. Values are compared as doubles. ``weight`` names a
    positive count column when each row already stands for that many samples
    (a table counted per group and value); if the table is grouped by the
    keys and the double value, that grouping is reused without a shuffle.
    """
    value = F.col(column).cast("double")
    n = F.col(weight) if weight else F.lit(1)
    counts = (samples.select(*keys, value.alias("_v"), n.alias("_w")).where(F.col("_v").isNotNull())
              .groupBy(*keys, "_v").agg(F.sum("_w").cast("long").alias("_n"))
              .withColumn("_b", order_bucket(F.col("_v"), bits)))

    totals = counts.groupBy(*keys, "_b").agg(F.sum("_n").alias("_bn"))
    earlier = (Window.partitionBy(*keys).orderBy("_b")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*keys, "_b",
                            F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("_before"),
                            F.sum("_bn").over(Window.partitionBy(*keys)).alias("_total"))

    within = (Window.partitionBy(*keys, "_b").orderBy("_v")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = (counts.join(offsets, [*keys, "_b"])
              .select(*keys, "_v", "_total",
                      (F.col("_before") + F.sum("_n").over(within) - F.col("_n")).alias("_first"),
                      (F.col("_before") + F.sum("_n").over(within)).alias("_after")))

    def holds(rank: Column) -> Column:
        return (F.col("_first") <= rank) & (rank < F.col("_after"))

    aggs = [F.max("_total").alias("_count")]
    for i, p in enumerate(points):
        position = F.lit(float(p)) * (F.col("_total") - 1)
        aggs += [F.max(F.when(holds(F.floor(position)), F.col("_v"))).alias(f"_lo{i}"),
                 F.max(F.when(holds(F.ceil(position)), F.col("_v"))).alias(f"_hi{i}")]
    per_group = ranked.groupBy(*keys).agg(*aggs)

    outs = []
    for i, (p, name) in enumerate(zip(points, names)):
        position = F.lit(float(p)) * (F.col("_count") - 1)
        lower, higher = F.floor(position), F.ceil(position)
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        blended = (higher - position) * lo + (position - lower) * hi
        outs.append(F.when((lower == higher) | (lo == hi), lo).otherwise(blended).cast("double").alias(name))
    return per_group.select(*keys, *outs)


def exact_percentiles(samples: DataFrame, column: str, points, names, bits: int = 10,
                      weight: str | None = None) -> DataFrame:
    """Exact linearly interpolated percentiles of a column: exactly one row."""
    return exact_percentiles_by(samples, [], column, points, names, bits, weight)
