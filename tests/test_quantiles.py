import math
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.quantiles import exact_percentiles_by, order_bucket

POINTS = (0.0, 0.01, 0.5, 0.9, 0.99, 1.0)
NAMES = tuple(f"p{i}" for i in range(len(POINTS)))


def _values(kind):
    rng = random.Random(11)
    if kind == "mixed":
        return [rng.choice([None, 0.0, -0.0, 1.0, -1.0]) if rng.random() < 0.1 else rng.gauss(0, 100)
                for _ in range(3000)]
    if kind == "seconds_grid":
        return [rng.randint(-100_000, 100_000) / 3600.0 for _ in range(3000)]
    if kind == "ties":
        return [float(rng.randint(0, 3)) for _ in range(500)]
    if kind == "extremes":
        return [1e-300, 2e-300, 1e300, -1e300, 3.0, float("inf"), float("-inf"), 3.0]
    return {"one": [5.5], "two": [1.0, 2.0], "empty": [], "nulls": [None, None]}[kind]


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return a == b or abs(a - b) <= 1e-9 * max(1.0, abs(b))


@pytest.mark.parametrize("kind", ["mixed", "seconds_grid", "ties", "extremes", "one", "two", "empty", "nulls"])
@pytest.mark.parametrize("keys", [[], ["g"]])
def test_matches_spark_percentile(spark, kind, keys):
    values = _values(kind)
    df = spark.createDataFrame([(f"g{i % 3}", v) for i, v in enumerate(values)], "g string, v double")
    got = {tuple(r[k] for k in keys): [r[n] for n in NAMES]
           for r in exact_percentiles_by(df, keys, "v", POINTS, NAMES).collect()}
    reference = df.where(F.col("v").isNotNull()) if keys else df
    expected = {tuple(r[k] for k in keys): list(r["p"]) if r["p"] is not None else [None] * len(POINTS)
                for r in reference.groupBy(*keys).agg(F.percentile("v", list(POINTS)).alias("p")).collect()}
    assert got.keys() == expected.keys()
    for k in expected:
        assert all(_same(a, b) for a, b in zip(got[k], expected[k])), (k, got[k], expected[k])


def test_global_result_is_one_row_without_samples(spark):
    df = spark.createDataFrame([], "v double")
    rows = exact_percentiles_by(df, [], "v", (0.5,), ("median",)).collect()
    assert len(rows) == 1 and rows[0]["median"] is None


def test_order_bucket_never_decreases(spark):
    rng = random.Random(5)
    values = sorted({rng.choice([-1, 1]) * math.exp(rng.uniform(-50, 50)) for _ in range(2000)}
                    | {0.0, 1.0, 2.0, 4.0, -2.0, float("inf"), float("-inf")})
    df = spark.createDataFrame([(v,) for v in values], "v double")
    buckets = [r["b"] for r in df.select(order_bucket(F.col("v")).alias("b"), "v").orderBy("v").collect()]
    assert buckets == sorted(buckets)


def test_weighted_rows_equal_repeated_rows(spark):
    rng = random.Random(3)
    counted = [(f"g{rng.randint(0, 2)}", float(rng.randint(-50, 50)), rng.randint(1, 4)) for _ in range(300)]
    weighted = spark.createDataFrame(counted, "g string, v double, n long")
    repeated = spark.createDataFrame([(g, v) for g, v, n in counted for _ in range(n)], "g string, v double")
    got = exact_percentiles_by(weighted, ["g"], "v", POINTS, NAMES, weight="n").orderBy("g").collect()
    expected = exact_percentiles_by(repeated, ["g"], "v", POINTS, NAMES).orderBy("g").collect()
    assert got == expected


def test_bucket_resolution_is_checked():
    with pytest.raises(ValueError):
        order_bucket(F.col("v"), bits=40)
