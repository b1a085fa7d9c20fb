"""Activation reports: how long accounts take from creation to first use.

Two meanings are kept apart on purpose. ``activation_latency`` measures each
creation row to the account's first *debit* (creations without a debit are
left out). ``account_activation`` and the reports built on it measure from
the earliest creation to the first debit *or credit*, keeping accounts that
never became active.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.events import ACCOUNT_CREATED, ACCOUNT_CREDITED, ACCOUNT_DEBITED, known_type_filter, percentage
from ledgerline.functions.time import hours_between, utc_date
from ledgerline.operators import quantiles

PERCENTILES = (0.5, 0.9, 0.99)
PERCENTILE_COLUMNS = ("median_hours", "p90_hours", "p99_hours")


def exact_percentiles(samples: DataFrame, column: str, names=PERCENTILE_COLUMNS,
                      points=PERCENTILES) -> DataFrame:
    """Exact linearly interpolated percentiles of a column: exactly one row.

    Nulls are skipped; with no samples every column is null. Ranked as a
    distributed job (see ``quantiles``), so no task holds all distinct values.
    """
    return quantiles.exact_percentiles(samples, column, points, names)


def approx_percentiles(samples: DataFrame, column: str, relative_error: float = 0.001,
                       names=PERCENTILE_COLUMNS, points=PERCENTILES) -> DataFrame:
    """Percentile estimates from a mergeable quantile sketch (bounded memory).

    ``relative_error`` bounds the rank error of each estimate; the sketch is
    merged across partitions, so no task sees all values.
    """
    accuracy = max(1, int(round(1.0 / relative_error)))
    values = F.percentile_approx(F.col(column).cast("double"), list(points), accuracy)
    row = samples.agg(values.alias("_p"))
    return row.select(*[F.col("_p")[i].cast("double").alias(n) for i, n in enumerate(names)])


def first_debit_samples(events: DataFrame) -> DataFrame:
    """Hours from each creation row to its account's first debit.

    Every creation row with a non-null account whose account has a dated debit
    gives one sample (repeated creations each add one); a creation without a
    time gives a null sample. Values may be negative.
    """
    creations = (events.where((F.col("eventType") == ACCOUNT_CREATED) & F.col("accountId").isNotNull())
                 .select("accountId", F.col("ts").alias("createdAt")))
    first_debit = (events.where((F.col("eventType") == ACCOUNT_DEBITED) & F.col("ts").isNotNull()
                                & F.col("accountId").isNotNull())
                   .groupBy("accountId").agg(F.min("ts").alias("firstDebitAt")))
    return (creations.join(first_debit, "accountId", "inner")
            .select(hours_between("createdAt", "firstDebitAt").alias("hours")))


def activation_latency(events: DataFrame) -> DataFrame:
    """Exact median, 90th and 99th percentile of hours from creation to first debit."""
    return exact_percentiles(first_debit_samples(events), "hours")


def approx_activation_latency(events: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """activation_latency estimated with a quantile sketch for very large logs."""
    return approx_percentiles(first_debit_samples(events), "hours", relative_error)


def account_activation(events: DataFrame) -> DataFrame:
    """Per created account: creation time, first debit or credit, and hours between.

    One row per non-null accountId with a creation row. createdAt is the
    earliest dated creation; firstActivityAt the earliest dated debit or credit,
    also before creation. Never-active accounts keep null activity. One
    aggregate over the account computes all of it.
    """
    t = F.col("eventType")
    moving = t.isin(ACCOUNT_DEBITED, ACCOUNT_CREDITED)
    per = (events.where(F.col("accountId").isNotNull() & known_type_filter())
           .groupBy("accountId")
           .agg(F.max((t == ACCOUNT_CREATED).cast("int")).alias("_created"),
                F.min(F.when(t == ACCOUNT_CREATED, F.col("ts"))).alias("createdAt"),
                F.min(F.when(moving, F.col("ts"))).alias("firstActivityAt")))
    return (per.where(F.col("_created") == 1)
            .select("accountId", "createdAt", "firstActivityAt",
                    hours_between("createdAt", "firstActivityAt").alias("hoursToFirstActivity")))


def first_activity_latency(events: DataFrame) -> DataFrame:
    """Exact median, 90th and 99th percentile of hours to first activity.

    Over active created accounts, one sample per account.
    """
    return exact_percentiles(account_activation(events), "hoursToFirstActivity")


def activation_rate(events: DataFrame) -> DataFrame:
    """Share of created accounts that ever had a debit or credit."""
    acts = account_activation(events)
    row = acts.agg(F.count(F.lit(1)).alias("createdAccounts"),
                   F.count("firstActivityAt").alias("activatedAccounts"))
    return row.select("createdAccounts", "activatedAccounts",
                      percentage(F.col("activatedAccounts"), F.col("createdAccounts")).alias("activationRatePct"))


def activation_by_cohort_day(events: DataFrame) -> DataFrame:
    """Activation counts and rate per account-creation day (UTC)."""
    from ledgerline.functions.time import utc_date

    acts = account_activation(events).withColumn("cohortDate", utc_date("createdAt"))
    h = F.col("hoursToFirstActivity")
    per = acts.groupBy("cohortDate").agg(
        F.count(F.lit(1)).alias("created"),
        F.count("firstActivityAt").alias("activated"),
        F.count(F.when((h >= 0) & (h <= 24), 1)).alias("activatedWithinDay"))
    return per.select("cohortDate", "created", "activated", "activatedWithinDay",
                      percentage(F.col("activated"), F.col("created")).alias("activationRatePct"))


def weekly_retention(events: DataFrame) -> DataFrame:
    """Per week of account creation and week since then, how many of those accounts were active.

    Weeks start on Monday, 00:00 UTC; week 0 is the creation week. An account is active in a week with a debit or
    credit at or after its earliest dated creation. All created accounts of a week count as its cohort,
    but for those without a creation time. Weeks without an active account have no row. Events are
    reduced to the latest one per account and week first, so a busy account is a few rows.
    """
    kind = F.col("eventType")
    week = F.trunc("date", "week")
    weeks = (events.where(known_type_filter() & F.col("accountId").isNotNull() & F.col("ts").isNotNull())
             .groupBy("accountId", week.alias("week"))
             .agg(F.min(F.when(kind == ACCOUNT_CREATED, F.col("ts"))).alias("created"),
                  F.max(F.when(kind != ACCOUNT_CREATED, F.col("ts"))).alias("lastActive")))
    accounts = (weeks.groupBy("accountId")
                .agg(F.min("created").alias("createdAt"), F.collect_list(F.struct("week", "lastActive")).alias("weeks"))
                .where("createdAt is not null").withColumn("cohortWeek", F.trunc(utc_date("createdAt"), "week")))
    active = F.filter("weeks", lambda w: w["lastActive"] >= F.col("createdAt"))
    # The cohort itself is counted as one more entry, without a week.
    marks = F.concat(F.array(F.lit(None).cast("date")), F.transform(active, lambda w: w["week"]))
    counts = accounts.select("cohortWeek", F.explode(marks).alias("week")).groupBy("cohortWeek", "week").agg(F.count("*").alias("accounts"))
    whole = counts.where("week is null").select("cohortWeek", F.col("accounts").alias("cohortAccounts"))
    return (counts.where("week is not null").join(whole, "cohortWeek")
            .select("cohortWeek", (F.datediff("week", "cohortWeek") / 7).cast("int").alias("weekNo"), "cohortAccounts",
                    F.col("accounts").alias("activeAccounts"), (F.col("accounts") / F.col("cohortAccounts") * 100).alias("retentionPct")))
