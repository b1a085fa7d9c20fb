"""Traffic reports: event volume per hour and type, peaks, spikes and daily activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.events import (
    ACCOUNT_CREATED, ACCOUNT_CREDITED, ACCOUNT_DEBITED, known_type_filter,
)
from ledgerline.functions.time import utc_date, utc_hour

MONEY = "decimal(38,2)"


def known_events(events: DataFrame) -> DataFrame:
    """Rows of the three known types (exact match)."""
    return events.where(known_type_filter())


def hourly_counts(events: DataFrame) -> DataFrame:
    """Known-type rows counted per (date, hour, eventType); undated rows form one group."""
    return (known_events(events)
            .groupBy("date", utc_hour("ts").alias("hour"), "eventType")
            .agg(F.count(F.lit(1)).alias("eventCount")))


def sorted_calendar_report(report: DataFrame, *order) -> DataFrame:
    """Sort a report of calendar hours or days.

    A plain sort keeps the aggregate before it in parallel tasks: coalescing to
    one task would pull every map task's partial groups into it.
    """
    return report.orderBy(*order)


def event_volume(events: DataFrame) -> DataFrame:
    """Known-type events per UTC day, hour and type, sorted by date, hour, count.

    Only the type is checked: rows with a null account count, and undated
    rows form a (null, null, type) group. Empty hours have no row.
    """
    return sorted_calendar_report(hourly_counts(events), F.col("date").asc_nulls_first(),
                                  F.col("hour").asc_nulls_first(), "eventCount", "eventType")


def hourly_volume_rollup(events: DataFrame) -> DataFrame:
    """Counts per (date, type) with per-day subtotals and a grand total.

    One grouping-sets aggregate; ``level`` says which grouping a row belongs
    to, so a null date at the first two levels means "undated".
    """
    rolled = (known_events(events)
              .rollup("date", "eventType")
              .agg(F.count(F.lit(1)).alias("eventCount"),
                   F.grouping_id().alias("_g")))
    level = (F.when(F.col("_g") == 0, F.lit("day_type"))
             .when(F.col("_g") == 1, F.lit("day"))
             .otherwise(F.lit("all")))
    return rolled.select(level.alias("level"), "date", "eventType", "eventCount")


def peak_hours(events: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest dated UTC hours by known-type count; the earlier hour wins a tie.

    Hours are aggregated first; the top k is a bounded take-ordered.
    """
    buckets = (known_events(events).where(F.col("date").isNotNull())
               .groupBy("date", utc_hour("ts").alias("hour"))
               .agg(F.count(F.lit(1)).alias("eventCount")))
    top = buckets.orderBy(F.desc("eventCount"), "date", "hour").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("eventCount"), "date", "hour"))
    return top.select("date", "hour", "eventCount", rank.alias("rank"))


def traffic_spikes(events: DataFrame, z: float = 3.0, lookback_hours: int = 24) -> DataFrame:
    """Hours whose count per type is far above the previous day's norm.

    An hour at least ``lookback_hours`` after its type's first is compared with
    the mean m and sample deviation s of the hours just before it, where hours
    without events count 0. It is a spike when s > 0 and its count exceeds
    m + z*s. An hour without events never is, so only hours that have some are
    kept, and the zeros enter through the number of hours that sums are divided by.
    """
    hour = F.floor(F.unix_seconds("ts") / F.lit(3600))
    counts = (known_events(events).where(F.col("ts").isNotNull())
              .groupBy("eventType", hour.alias("_hour"))
              .agg(F.count(F.lit(1)).alias("eventCount")))
    by_type = Window.partitionBy("eventType").orderBy("_hour")
    back = by_type.rangeBetween(-lookback_hours, -1)
    count = F.col("eventCount").cast("decimal(18,0)")
    total, squares = F.coalesce(F.sum(count).over(back), F.lit(0)), F.coalesce(F.sum(count * count).over(back), F.lit(0))
    scored = counts.select(
        "eventType", "_hour", "eventCount",
        F.min("_hour").over(by_type).alias("_first"),
        (total.cast("double") / lookback_hours).alias("_m"),
        (squares * lookback_hours - total * total).cast("double").alias("_spread"))
    deviation = F.sqrt(F.col("_spread") / (lookback_hours * (lookback_hours - 1)))
    start = F.timestamp_seconds(F.col("_hour") * 3600)
    return (scored.where((F.col("_hour") - F.col("_first") >= lookback_hours) & (F.col("_spread") > 0)
                         & (F.col("eventCount") > F.col("_m") + F.lit(z) * deviation))
            .select(utc_date(start).alias("date"), utc_hour(start).alias("hour"), "eventType", "eventCount",
                    ((F.col("eventCount") - F.col("_m")) / deviation).alias("zScore")))


def daily_active_accounts(events: DataFrame) -> DataFrame:
    """Distinct non-null accounts with a known-type event, per dated day; 0 on days with null accounts only.

    Duplicates are removed per (date, account) first (a map-side combined
    aggregate), then counted per day.
    """
    pairs = (known_events(events).where(F.col("date").isNotNull())
             .select("date", "accountId").distinct())
    return pairs.groupBy("date").agg(F.count("accountId").alias("activeAccounts"))


def approx_daily_active_accounts(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct active accounts per day from mergeable HLL sketches.

    Also returns no sketch column, but ``daily_account_sketches`` gives the
    binary sketches, which ``hll_union_agg`` merges into estimates for any set
    of days with the same error bound.
    """
    sketches = daily_account_sketches(events, lg_config_k)
    return sketches.select("date", F.hll_sketch_estimate("sketch").cast("double").alias("activeAccountsEstimate"))


def daily_account_sketches(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One HLL sketch of active accounts per dated day."""
    return (known_events(events).where(F.col("date").isNotNull())
            .groupBy("date").agg(F.hll_sketch_agg("accountId", lg_config_k).alias("sketch")))


def daily_money_flow(events: DataFrame) -> DataFrame:
    """Per day: money opened, credited and debited across all accounts, and the net."""
    t = F.col("eventType")

    def total(kind: str, field: str):
        return F.coalesce(F.sum(F.when(t == kind, F.col(field))), F.lit(0)).cast(MONEY)

    per = known_events(events).groupBy("date").agg(
        total(ACCOUNT_CREATED, "initialBalance").alias("openingsTotal"),
        total(ACCOUNT_CREDITED, "amount").alias("creditTotal"),
        total(ACCOUNT_DEBITED, "amount").alias("debitTotal"),
        F.count(F.lit(1)).alias("events"))
    return per.select("date", "openingsTotal", "creditTotal", "debitTotal",
                      (F.col("openingsTotal") + F.col("creditTotal") - F.col("debitTotal")).cast(MONEY).alias("netChange"),
                      "events")


def top_debits_per_day(events: DataFrame, k: int = 5) -> DataFrame:
    """The k largest debits of each day; ties go to the earlier ts, then smaller eventId.

    A ranking window with ``rank <= k``: Spark plans a partial window-group
    limit before the shuffle, so each task sends at most k rows per day and a
    busy day never lands whole in one task.
    """
    order = [F.desc("amount"), F.asc("ts"), F.asc_nulls_last("eventId")]
    cands = (events.where((F.col("eventType") == ACCOUNT_DEBITED) & F.col("date").isNotNull()
                          & F.col("amount").isNotNull())
             .select("date", "accountId", "eventId", "ts", "amount"))
    ranked = cands.withColumn("rank", F.row_number().over(Window.partitionBy("date").orderBy(*order)))
    return (ranked.where(F.col("rank") <= k)
            .select("date", F.col("rank").cast("int"), "accountId", "eventId", "ts", "amount"))
