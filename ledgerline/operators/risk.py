"""The chance that an account will be overdrawn soon, learned from how the log went before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.events import ACCOUNT_CREDITED, ACCOUNT_DEBITED
from ledgerline.functions.schema import BALANCE_COLUMNS
from ledgerline.operators.series import DEFAULT_POLICY, SplitPolicy, ledger_series
from ledgerline.session import staged

SPANS = (7, 30)  # days before the cutoff that activity is measured over
HORIZON = 30


def _size(value: Column) -> Column:
    """An amount of either sign on a logarithmic scale."""
    value = F.coalesce(value.cast("double"), F.lit(0.0))
    return F.signum(value) * F.log1p(F.abs(value))


def _facts(series: DataFrame, cutoff: dt.datetime, until: dt.datetime) -> tuple[DataFrame, list[str]]:
    """Per account with a balance of zero or more at ``cutoff``: that balance, what it did before, and ``overdrawn`` up to ``until``."""
    now, ts, balance = F.lit(cutoff), F.col("ts"), F.col("runningBalance")
    past = ts.isNull() | (ts < now)
    ago = F.timestamp_diff("HOUR", ts, now) / 24
    only = lambda condition, value: F.when(past & condition, value)
    debit, credit = F.col("eventType") == ACCOUNT_DEBITED, F.col("eventType") == ACCOUNT_CREDITED
    measures = {
        "lowest": _size(F.min(only(F.lit(True), balance))), "highest": _size(F.max(only(F.lit(True), balance))),
        "timesBelow": F.log1p(F.count(only(balance < 0, 1))), "largestDebit": _size(-F.min(only(debit, F.col("delta")))),
        "idle": F.coalesce(F.min(only(ts.isNotNull(), ago)), F.lit(999.0)), "age": F.coalesce(F.max(only(ts.isNotNull(), ago)), F.lit(999.0)),
    }
    for days in SPANS:
        recent = ago <= days
        measures |= {f"debits{days}": F.log1p(F.count(only(recent & debit, 1))), f"credits{days}": F.log1p(F.count(only(recent & credit, 1))),
                     f"spent{days}": _size(-F.sum(only(recent & debit, F.col("delta")))), f"received{days}": _size(F.sum(only(recent & credit, F.col("delta"))))}
    per = series.where("accountId is not null").groupBy("accountId").agg(
        F.sum(only(F.lit(True), F.col("delta"))).cast("decimal(38,2)").alias("balance"),
        F.coalesce(F.max((ts >= now) & (ts < F.lit(until)) & (balance < 0)), F.lit(False)).alias("overdrawn"),
        *[value.cast("double").alias(name) for name, value in measures.items()])
    per = per.where("balance >= 0").withColumn("held", _size(F.col("balance"))).withColumn("reserve", F.col("held") - F.col(f"spent{SPANS[-1]}"))
    return per, [*measures, "held", "reserve"]


def overdraft_risk(events: DataFrame, cutoff: dt.datetime = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc),
                   until: dt.datetime = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc), most_lessons: int = 200_000,
                   policy: SplitPolicy = DEFAULT_POLICY) -> DataFrame:
    """Predict for each account with a balance of zero or more at ``cutoff`` whether it will be overdrawn before ``until``.

    Gives ``accountId``, ``balance`` at the cutoff, ``risk`` from 0 to 1, and ``overdrawn``, what happened.
    A forest learns from how accounts stood 60 and 30 days before the cutoff, and what came of them within the
    next 30 days: from all such cases, or ``most_lessons`` drawn by hash if there are more. It sees rows dated before the cutoff and undated ones only, so
    later rows change no risk. Where all or none were overdrawn before, the risk is 1 or 0 for every account.
    """
    series = staged(ledger_series(events, policy).rows.select(*BALANCE_COLUMNS), "series")
    known = series.where(F.col("ts").isNull() | (F.col("ts") < F.lit(cutoff)))
    lessons = None
    for steps in (2, 1):
        then = cutoff - dt.timedelta(days=HORIZON * steps)
        rows, features = _facts(known, then, then + dt.timedelta(days=HORIZON))
        lessons = rows if lessons is None else lessons.unionByName(rows)
    vector = VectorAssembler(inputCols=features, outputCol="_features")
    # One sorted file, so that the forest draws the same rows however the log is laid out.
    lessons = lessons.orderBy(F.xxhash64("accountId", "age"), "accountId", "age").limit(most_lessons)
    lessons = staged(lessons, "lessons").withColumn("_label", F.col("overdrawn").cast("double"))
    # What is known at the cutoff comes from the known rows alone; what happened is looked up apart.
    now, _ = _facts(known, cutoff, until)
    happened = (series.where("accountId is not null").groupBy("accountId").agg(F.coalesce(F.max(
        (F.col("ts") >= F.lit(cutoff)) & (F.col("ts") < F.lit(until)) & (F.col("runningBalance") < 0)), F.lit(False)).alias("overdrawn")))
    now = now.drop("overdrawn").join(happened, "accountId")
    share = lessons.agg(F.avg("_label")).first()[0]
    if share in (None, 0.0, 1.0):
        return now.select("accountId", "balance", F.lit(share or 0.0).alias("risk"), "overdrawn")
    forest = RandomForestClassifier(featuresCol="_features", labelCol="_label", numTrees=100, maxDepth=6, minInstancesPerNode=5, seed=7)
    scored = forest.fit(vector.transform(lessons)).transform(vector.transform(now))
    return scored.select("accountId", "balance", vector_to_array("probability")[1].alias("risk"), "overdrawn")
