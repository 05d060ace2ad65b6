import random
import statistics
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerwatch.operators.stats import approx_median, exact_median, global_rank, value_bucket


def _rows(seed, n_keys=6, n=400):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rng.random() < 0.4 else f"k{rng.randrange(n_keys)}"
        value = None if rng.random() < 0.05 else Decimal(rng.choice([rng.randint(-500, 50000), 100, 100, 250])) / 100
        rows.append((key, value))
    rows += [("single", Decimal("7.00")), ("pair", Decimal("1.00")), ("pair", Decimal("2.00")), ("none", None)]
    return rows


def test_exact_median_matches_brute_force(spark):
    rows = _rows(7)
    df = spark.createDataFrame(rows, "k string, v decimal(18,6)")
    got = {r["k"]: r["median"] for r in exact_median(df, "v", ["k"]).collect()}
    by_key = {}
    for k, v in rows:
        if v is not None:
            by_key.setdefault(k, []).append(v)
    assert set(got) == set(by_key)
    for k, values in by_key.items():
        assert got[k] == statistics.median(values), k


def test_global_median_matches_brute_force(spark):
    for seed in (1, 2, 3):
        rows = _rows(seed)
        df = spark.createDataFrame(rows, "k string, v decimal(18,6)")
        values = [v for _, v in rows if v is not None]
        assert exact_median(df, "v").first()["median"] == statistics.median(values)
    empty = spark.createDataFrame([("a", None)], "k string, v decimal(18,6)")
    assert exact_median(empty, "v").first()["median"] is None


def test_value_bucket_is_monotone(spark):
    values = sorted({Decimal(x) / 100 for x in range(-200000, 200000, 137)} | {Decimal("0.001"), Decimal("999.999")})
    df = spark.createDataFrame([(v,) for v in values], "v decimal(18,6)")
    buckets = [r[0] for r in df.orderBy("v").select(value_bucket(F.col("v"))).collect()]
    assert buckets == sorted(buckets)


def test_approx_median_rank_error(spark):
    rows = [("a", Decimal(i)) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "k string, v decimal(18,6)")
    m = approx_median(df, "v", ["k"]).first()["median"]
    assert abs(float(m) - 500.5) <= 10


def test_global_rank_is_a_total_order(spark):
    rng = random.Random(3)
    rows = [(f"id{i:04d}", rng.randint(0, 5), rng.randint(0, 30)) for i in range(300)]
    df = spark.createDataFrame(rows, "id string, score int, amount int").repartition(5)
    order = [F.col("score").desc(), F.col("amount").desc(), F.col("id").asc()]
    got = {r["id"]: r["rank"] for r in global_rank(df, order).collect()}
    expected = sorted(rows, key=lambda r: (-r[1], -r[2], r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(expected)}
    window_rank = df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    assert got == {r["id"]: r["rank"] for r in window_rank.collect()}
