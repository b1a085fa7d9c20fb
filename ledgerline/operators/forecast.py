"""Capacity planning: forecast hourly known-type event volume for the coming days.

A seasonal-naive model by hour of week: the forecast for an hour is the mean
of the same hour of the week over the last ``weeks`` weeks of history
(zero-filled), with the lowest and highest of those weeks as a band. History
ends at the last hour of an event that had happened when it was ingested, so
timestamps of clocks that run ahead do not move it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.time import parse_instant, utc_date, utc_hour
from ledgerline.operators.volume import known_events


def volume_forecast(events: DataFrame, days: int = 7, weeks: int = 4) -> DataFrame:
    """Forecast of known-type events per UTC hour for the ``days`` after the history."""
    dated = known_events(events).where(F.col("ts").isNotNull())
    hour = F.floor(F.unix_seconds("ts") / F.lit(3600)).cast("long")
    counts = dated.groupBy(hour.alias("h")).agg(F.count(F.lit(1)).alias("c"))
    end = dated.where(F.col("ts") <= parse_instant("ingestedAt")).select(F.max(hour)).scalar()
    window_hours = weeks * 7 * 24
    history = counts.where((F.col("h") > end - window_hours) & (F.col("h") <= end))
    one_row = events.sparkSession.range(1)
    grid = (one_row.select(F.explode(F.sequence(end - window_hours + 1, end)).alias("h"))
            .join(history, "h", "left").withColumn("c", F.coalesce(F.col("c"), F.lit(0))))
    by_slot = (grid.groupBy(F.pmod(F.col("h"), F.lit(168)).alias("slot"))
               .agg(F.avg("c").alias("forecastCount"), F.min("c").alias("low"), F.max("c").alias("high")))
    future = (one_row.select(F.explode(F.sequence(end + 1, end + days * 24)).alias("h"))
              .withColumn("slot", F.pmod(F.col("h"), F.lit(168))))
    out = future.join(by_slot, "slot", "left")
    start = F.timestamp_seconds(F.col("h") * 3600)
    return out.select(start.alias("hourStart"), utc_date(start).alias("date"), utc_hour(start).alias("hour"),
                      F.col("forecastCount").cast("double"), F.col("low").cast("long"),
                      F.col("high").cast("long")).orderBy("hourStart")
