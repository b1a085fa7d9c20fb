"""Data-quality reports: malformed events, dead letters and ledger anomalies.

A row is malformed when its type is non-null and unknown, its account is
null, or its event time is null. A malformed row is dated by its event day,
else by its ingestion day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.events import (
    ACCOUNT_CREATED, ACCOUNT_CREDITED, ACCOUNT_DEBITED, KNOWN_EVENT_TYPES,
    dlq_day, is_known, known_type_filter, malformed_reason, percentage,
)
from ledgerline.functions.schema import EVENT_COLUMNS
from ledgerline.functions.time import epoch_seconds, parse_instant
from ledgerline.operators.quantiles import exact_percentiles_by
from ledgerline.operators.volume import sorted_calendar_report

MONEY = "decimal(38,2)"


def dlq_error_rate(events: DataFrame) -> DataFrame:
    """Per day, malformed events as a percentage of dated known-type events.

    One pass and one aggregate: each row adds to the known total of its event
    day and, when malformed, to the dead-letter count of its fallback day
    (a dated known-type row has the same day for both). Days without
    known-type events are dropped; the rate can exceed 100.
    """
    total_day = F.when(is_known("eventType") & F.col("date").isNotNull(), F.col("date"))
    bad_day = F.when(malformed_reason().isNotNull(), dlq_day())
    per_day = (events.select(total_day.alias("_t"), bad_day.alias("_b"))
               .where(F.col("_t").isNotNull() | F.col("_b").isNotNull())
               .groupBy(F.coalesce("_t", "_b").alias("date"))
               .agg(F.count("_t").alias("totalEvents"), F.count("_b").alias("dlqEvents")))
    rates = (per_day.where(F.col("totalEvents") > 0)
             .select("date", "totalEvents", "dlqEvents",
                     percentage(F.col("dlqEvents"), F.col("totalEvents")).alias("errorRatePct")))
    return sorted_calendar_report(rates, "date")


def dead_letter_events(events: DataFrame) -> DataFrame:
    """Every malformed row with its fallback day and the first reason that applies."""
    reason = malformed_reason()
    return (events.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("eventType", "eventId", "occurredAt", "accountId", "ingestedAt",
                    dlq_day().alias("dlqDate"), "reason"))


def daily_malformed_count(events: DataFrame) -> DataFrame:
    """Malformed rows per fallback day, with a null day for rows with no usable time."""
    return (dead_letter_events(events).groupBy(F.col("dlqDate").alias("date"))
            .agg(F.count(F.lit(1)).alias("dlqEvents")))


def suspicious_amounts(events: DataFrame) -> DataFrame:
    """Known-type rows whose money is missing, negative, or zero on a debit or credit."""
    t = F.col("eventType")
    value = F.when(t == ACCOUNT_CREATED, F.col("initialBalance")).otherwise(F.col("amount"))
    reason = (F.when(F.col("value").isNull(), F.lit("missing"))
              .when(F.col("value") < 0, F.lit("negative"))
              .when((F.col("value") == 0) & (t != ACCOUNT_CREATED), F.lit("zero")))
    return (events.where(known_type_filter())
            .withColumn("value", value.cast("decimal(18,2)"))
            .withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("eventId", "accountId", "eventType", "occurredAt", "value", "reason"))


def unparseable_timestamps(events: DataFrame) -> DataFrame:
    """Distinct occurredAt texts that are present but not valid instants, with counts."""
    return (events.where(F.col("occurredAt").isNotNull() & parse_instant("occurredAt").isNull())
            .groupBy("occurredAt").agg(F.count(F.lit(1)).alias("rows")))


def event_type_variants(events: DataFrame) -> DataFrame:
    """Unknown event-type values and which known type each one likely meant."""
    return (events.where(~is_known("eventType"))
            .groupBy("eventType").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("matchesKnown", likely_type()))


def likely_type() -> Column:
    """The known type that ``eventType`` equals without spaces and underscores and ignoring case, else null."""
    norm = F.lower(F.regexp_replace(F.col("eventType"), "[ _]", ""))
    match = F.lit(None).cast("string")
    for known in reversed(KNOWN_EVENT_TYPES):
        match = F.when(norm == known.lower(), F.lit(known)).otherwise(match)
    return match


# The standard account id: 'account-' and exactly twelve ASCII digits.
ACCOUNT_ID_FORM = r"^account-[0-9]{12}\z"


def account_id_format(events: DataFrame) -> DataFrame:
    """Account ids not in the standard form, with counts and the kind of problem."""
    a = F.col("accountId")
    tidied = F.lower(F.regexp_replace(a, r"^\s+|\s+$", ""))
    return (events.where(a.isNotNull() & ~a.rlike(ACCOUNT_ID_FORM))
            .groupBy("accountId").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("issue", F.when(tidied.rlike(ACCOUNT_ID_FORM), F.lit("case_or_space"))
                        .otherwise(F.lit("other"))))


def replayed_event_ids(events: DataFrame) -> DataFrame:
    """Event ids found in two or more rows: copies, distinct variants and accounts.

    Identical rows are collapsed first, so the per-id work is bounded by the
    number of distinct variants, not by how often a row was repeated.
    """
    variants = (events.where(F.col("eventId").isNotNull())
                .groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies")))
    per_id = variants.groupBy("eventId").agg(
        F.sum("_copies").alias("copies"),
        F.count(F.lit(1)).alias("variants"),
        F.count_distinct("accountId").alias("accounts"))
    return per_id.where(F.col("copies") >= 2)


def dedupe_replays(events: DataFrame) -> DataFrame:
    """Collapse repeated and re-delivered events to one row per event id.

    The kept row has the earliest valid ingestedAt (invalid or null last), then
    the smallest eventType, occurredAt, accountId, initialBalance, amount and
    ingestedAt, nulls first. Rows without an eventId keep one copy of each
    distinct row. Output rows are unchanged input rows; applying it twice
    changes nothing. A min-by aggregate keeps only one candidate per id in
    each task, so repeated ids never pile up in one place.
    """
    base = events.select(*EVENT_COLUMNS)
    ingested = parse_instant("ingestedAt")
    # Each tie-break column is paired with its null flag so nulls sort first.
    fields = [c for c in EVENT_COLUMNS if c != "eventId"]
    order = F.struct(ingested.isNull().alias("k0"), ingested.alias("k1"),
                     *[F.struct(F.col(c).isNotNull(), F.col(c)).alias(f"v{i}") for i, c in enumerate(fields)])
    with_id = (base.where(F.col("eventId").isNotNull())
               .groupBy("eventId")
               .agg(F.min_by(F.struct(*EVENT_COLUMNS), order).alias("_row"))
               .select("_row.*"))
    without_id = base.where(F.col("eventId").isNull()).distinct()
    return with_id.unionByName(without_id)


def movements_before_creation(events: DataFrame) -> DataFrame:
    """Accounts with debits or credits dated strictly before their creation."""
    t = F.col("eventType")
    accts = F.col("accountId").isNotNull()
    created = (events.where(accts & (t == ACCOUNT_CREATED) & F.col("ts").isNotNull())
               .groupBy("accountId").agg(F.min("ts").alias("createdAt")))
    moves = (events.where(accts & t.isin(ACCOUNT_DEBITED, ACCOUNT_CREDITED) & F.col("ts").isNotNull())
             .groupBy("accountId", "ts").agg(F.count(F.lit(1)).alias("_n")))
    early = moves.join(created, "accountId").where(F.col("ts") < F.col("createdAt"))
    return early.groupBy("accountId", "createdAt").agg(
        F.min("ts").alias("firstMovementAt"), F.sum("_n").alias("movementsBefore"))


def uncreated_accounts(events: DataFrame) -> DataFrame:
    """Accounts with debits or credits but no creation event."""
    from ledgerline.functions.events import signed_delta

    t = F.col("eventType")
    moving = t.isin(ACCOUNT_DEBITED, ACCOUNT_CREDITED)
    per = (events.where(F.col("accountId").isNotNull() & known_type_filter())
           .groupBy("accountId")
           .agg(F.count(F.when(t == ACCOUNT_CREATED, 1)).alias("_creations"),
                F.count(F.when(moving, 1)).alias("movements"),
                F.min(F.when(moving, F.col("ts"))).alias("firstAt"),
                F.max(F.when(moving, F.col("ts"))).alias("lastAt"),
                F.sum(F.when(moving, signed_delta())).cast(MONEY).alias("netDelta")))
    return (per.where((F.col("_creations") == 0) & (F.col("movements") > 0))
            .select("accountId", "movements", "firstAt", "lastAt", "netDelta"))


def repeated_creations(events: DataFrame) -> DataFrame:
    """Accounts created more than once, by re-delivery or a second creation."""
    per = (events.where(F.col("accountId").isNotNull() & (F.col("eventType") == ACCOUNT_CREATED))
           .groupBy("accountId")
           .agg(F.count(F.lit(1)).alias("creations"),
                F.count_distinct("eventId").alias("distinctEventIds"),
                F.coalesce(F.sum("initialBalance"), F.lit(0)).cast(MONEY).alias("openingsTotal"),
                F.min("ts").alias("firstCreatedAt"),
                F.max("ts").alias("lastCreatedAt")))
    return per.where(F.col("creations") >= 2)


def ingestion_lag_by_day(events: DataFrame) -> DataFrame:
    """Per event day: lag from event time to ingestion, exact median and p99.

    Known-type rows with both times valid. Rows are counted once per
    (day, lag); the day's counts add those up, and the percentiles are ranked
    from them as a distributed job per day (see ``quantiles``), so a burst
    day's distinct lags are spread over many tasks.
    """
    ingested = parse_instant("ingestedAt")
    lag = (epoch_seconds(ingested) - epoch_seconds("ts")).cast("double")
    per_lag = (events.where(known_type_filter() & F.col("ts").isNotNull())
               .select("date", lag.alias("lag"))
               .where(F.col("lag").isNotNull())
               .groupBy("date", "lag").agg(F.count(F.lit(1)).alias("n")))
    n = F.col("n")
    counts = per_lag.groupBy("date").agg(
        F.sum(n).alias("events"),
        F.coalesce(F.sum(F.when(F.col("lag") > 3600, n)), F.lit(0)).alias("lateEvents"),
        F.coalesce(F.sum(F.when(F.col("lag") < 0, n)), F.lit(0)).alias("negativeLag"))
    lags = exact_percentiles_by(per_lag, ["date"], "lag", (0.5, 0.99), ("medianLagSeconds", "p99LagSeconds"),
                                weight="n")
    return counts.join(lags, "date").select("date", "events", "medianLagSeconds", "p99LagSeconds",
                                            "lateEvents", "negativeLag")


def account_activity_summary(events: DataFrame) -> DataFrame:
    """Per account: counts by type and of malformed rows, first/last time, money moved."""
    t = F.col("eventType")
    known = is_known("eventType")
    return (events.where(F.col("accountId").isNotNull())
            .groupBy("accountId")
            .agg(F.count(F.when(t == ACCOUNT_CREATED, 1)).alias("creations"),
                 F.count(F.when(t == ACCOUNT_DEBITED, 1)).alias("debits"),
                 F.count(F.when(t == ACCOUNT_CREDITED, 1)).alias("credits"),
                 F.count(malformed_reason()).alias("malformed"),
                 F.min(F.when(known, F.col("ts"))).alias("firstEventAt"),
                 F.max(F.when(known, F.col("ts"))).alias("lastEventAt"),
                 F.coalesce(F.sum(F.when(t == ACCOUNT_DEBITED, F.col("amount"))), F.lit(0)).cast(MONEY).alias("totalDebited"),
                 F.coalesce(F.sum(F.when(t == ACCOUNT_CREDITED, F.col("amount"))), F.lit(0)).cast(MONEY).alias("totalCredited")))

