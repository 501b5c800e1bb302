"""Forecasts and repurchase scores use the past only, and beat the obvious guess."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators import learning


def test_backtest_ignores_the_held_out_months(spark, sf01):
    sales = jobs.monthly_sales(spark, sf01)
    found = learning.forecast_backtest(sales).orderBy("order_year", "order_month").collect()
    assert [(r.order_year, r.order_month) for r in found] == [(2024, m) for m in range(1, 13)]
    past = {(r.order_year, r.order_month): r.total_revenue for r in sales.collect()}
    for r in found:
        assert r.actual_revenue == past[2024, r.order_month] and r.naive_revenue == past[2023, r.order_month]
        assert abs(r.error - (r.forecast_revenue - r.actual_revenue)) < 1e-6 and abs(r.pct_error * r.actual_revenue - r.error) < 1e-6
    assert sum(abs(r.error) for r in found) <= 1.1 * sum(abs(r.naive_revenue - r.actual_revenue) for r in found)
    changed = sales.withColumn("total_revenue", F.when(F.col("order_year") == 2024, F.lit(7.0)).otherwise(F.col("total_revenue")))
    again = learning.forecast_backtest(changed).orderBy("order_month").collect()
    assert all(abs(a.forecast_revenue - b.forecast_revenue) < 1e-6 * b.forecast_revenue for a, b in zip(again, found))
    few = learning.forecast_backtest(sales.where("order_year = 2021 AND order_month < 3")).collect()
    assert len(few) == 2 and all(r.forecast_revenue is None and r.naive_revenue is None for r in few)


def test_repurchase_scores_come_from_the_past(spark, sf01):
    orders = jobs.orders_latest(spark, sf01)
    found = {r.customer_id: r for r in learning.repurchase_prediction(orders).collect()}
    cut, end = dt.datetime(2024, 10, 3), dt.datetime(2025, 1, 1)
    before, again = {}, set()
    for r in orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL").select("customer_id", "order_date").collect():
        if r.order_date < cut:
            before[r.customer_id] = before.get(r.customer_id, 0) + 1
        elif r.order_date < end:
            again.add(r.customer_id)
    assert {c: (r.orders_before, r.bought_again) for c, r in found.items()} == {c: (n, c in again) for c, n in before.items()}
    assert all(0 <= r.score <= 1 for r in found.values())
    share = sum(r.bought_again for r in found.values()) / len(found)
    assert sum((r.score - r.bought_again) ** 2 for r in found.values()) / len(found) < share * (1 - share)
    alone = {r.customer_id: r.score for r in learning.repurchase_prediction(orders.where(F.col("order_date") < F.lit(str(cut)).cast("timestamp_ntz"))).collect()}
    assert alone.keys() == found.keys() and all(abs(alone[c] - r.score) < 1e-9 for c, r in found.items())
    assert learning.repurchase_prediction(orders.limit(0)).count() == 0


def test_rating_effects_are_those_of_an_iterative_ridge_regression(spark):
    # Made-up reviews whose ratings depend on the product and the reader's age.
    rows = [(i, f"p{i % 37}", f"c{i % 37 % 5}", f"b{i % 37 % 3}", f"a{i * 7 % 4}", float(1 + (i % 37 + i * 7 % 4 + i % 2) % 5)) for i in range(600)]
    df = spark.createDataFrame(rows, "review_id long, product string, category string, price_band string, age_group string, rating double")
    cats = ["product", *learning.FACTORS]
    indexed = StringIndexer(inputCols=cats, outputCols=[f"{c}_ix" for c in cats]).fit(df).transform(df)
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats], dropLast=False)
    features = VectorAssembler(inputCols=[f"{c}_oh" for c in cats], outputCol="features").transform(encoder.fit(indexed).transform(indexed))
    levels = F.array(F.lit(""), *[F.concat(F.lit(f"{c}="), F.col(c)) for c in learning.FACTORS])
    train = df.select("*", levels.alias("levels"), F.lit(0).alias("fit"))
    by_level, by_product = learning._ridge_effects(train, (0.01, 0.5))
    ours = train.join(by_level, "fit").join(by_product, ["fit", "product"])
    for j, penalty in enumerate((0.01, 0.5)):
        ridge = LinearRegression(labelCol="rating", regParam=penalty, standardization=False, solver="l-bfgs", maxIter=500, tol=1e-12)
        expected = {r.review_id: r.prediction for r in ridge.fit(features).transform(features).collect()}
        found = {r.review_id: r.p for r in ours.select("review_id", learning._ridge_prediction(j).alias("p")).collect()}
        assert found == pytest.approx(expected, abs=1e-4)


def test_rating_prediction_takes_few_passes_over_the_reviews(spark, sf001):
    spark.sparkContext.setJobGroup("ratings", "rating prediction")
    try:
        assert jobs.rating_prediction(spark, sf001).count() > 0
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("ratings")) < 60
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize("block", [3, 2048])
def test_best_items_are_those_of_all_products(spark, block):
    rng = np.random.default_rng(5)
    users, items = (rng.integers(-3, 4, (size, 4)) * rng.integers(1, 5, (size, 1)) for size in (25, 40))
    table = lambda rows: spark.createDataFrame([(k, [float(x) for x in row]) for k, row in enumerate(rows)], "id int, features array<float>")
    found = {}
    for row in learning.best_items(table(users), table(items), 5, block).orderBy("user", "rank").collect():
        found.setdefault(row["user"], []).append((row["item"], row["score"]))
    scores = users @ items.T
    assert found == {u: [(int(i), scores[u, i]) for i in np.lexsort((range(40), -scores[u]))[:5]] for u in range(25)}
    assert learning.best_items(table(users), table(items[:2]), 5, block).count() == 50


def test_hit_rate_reads_recommendations_that_were_computed_once(spark, sf001, capsys):
    jobs.recommendation_hit_rate(spark, sf001).explain()
    assert "MapInArrow" not in capsys.readouterr().out
