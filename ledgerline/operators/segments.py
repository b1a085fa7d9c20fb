"""Groups of accounts that use the ledger alike."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.events import ACCOUNT_CREDITED, ACCOUNT_DEBITED
from ledgerline.session import staged

MEASURES = ("debits", "credits", "meanDebit", "meanCredit")


def account_segments(events: DataFrame, segments: int = 5) -> DataFrame:
    """Put each account with a debit or credit into one of ``segments`` groups by how often and how much it moves.

    The four measures are how many debits and credits it has and their mean amounts (0 without any), each as ln(1 + v) with
    negative means as 0, scaled to mean 0 and deviation 1. The groups are those of k-means, numbered by
    falling number of accounts. There are fewer groups if there are fewer different accounts.
    """
    kind, amount = F.col("eventType"), F.col("amount")
    moves = events.where(kind.isin(ACCOUNT_DEBITED, ACCOUNT_CREDITED) & F.col("accountId").isNotNull())
    own = lambda which: F.when(kind == which, amount)
    mean = lambda which: F.coalesce(F.try_divide(F.sum(own(which)).cast("double"), F.count(own(which))), F.lit(0.0))
    per = staged(moves.groupBy("accountId").agg(
        F.count(F.when(kind == ACCOUNT_DEBITED, 1)).alias("debits"), F.count(F.when(kind == ACCOUNT_CREDITED, 1)).alias("credits"),
        mean(ACCOUNT_DEBITED).alias("meanDebit"), mean(ACCOUNT_CREDITED).alias("meanCredit")), "account-measures")
    if per.isEmpty():
        return per.select("accountId", F.lit(1).alias("segment"), *MEASURES)
    logs = per.select("*", *[F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0))).alias(f"_{name}") for name in MEASURES])
    rows = VectorAssembler(inputCols=[f"_{name}" for name in MEASURES], outputCol="_raw").transform(logs)
    rows = StandardScaler(inputCol="_raw", outputCol="_point", withMean=True).fit(rows).transform(rows)
    model = KMeans(k=segments, featuresCol="_point", predictionCol="_group", seed=5, maxIter=500, tol=1e-9, initSteps=5).fit(rows)
    grouped = model.transform(rows)
    sizes = grouped.groupBy("_group").agg(F.count("*").alias("_size"))  # one row a segment
    ranks = sizes.select("_group", F.row_number().over(Window.orderBy(F.desc("_size"), "_group")).alias("segment"))
    return grouped.join(F.broadcast(ranks), "_group").select("accountId", "segment", *MEASURES)
