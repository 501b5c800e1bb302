"""Jobs without an exact SQL statement, checked against brute force, error
bounds or held-out accuracy on the small and odd folders."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from oracle import duck
from tillroll import jobs
from tillroll.operators import cleaning, dedup, metrics
from tillroll.operators.reference_sql import with_views
from tillroll.sources import read_customer_exports, read_export, with_arrival_order

FOLDERS = ["sf001", "odd_dir"]


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def _exact_monthly_buyers(folder):
    sql = with_views(
        "SELECT order_year, order_month, count(DISTINCT customer_id) AS n FROM orders_clean "
        "WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2",
        "orders_clean",
    )
    return {(r[0], r[1]): r[2] for r in duck(sql, folder)[1]}


def test_approx_distinct_buyers_within_five_percent(spark, folder):
    exact = _exact_monthly_buyers(folder)
    got = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_buyers_monthly(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] >= 1 and abs(got[k] - n) <= 0.05 * n


def test_approx_quantiles_rank_within_one_percent(spark, folder):
    sql = with_views(
        "SELECT order_year, total_amount FROM orders_latest WHERE order_date IS NOT NULL AND total_amount IS NOT NULL",
        "orders_latest",
    )
    _, rows = duck(sql, folder)
    by_year: dict[int, list[float]] = {}
    for y, a in rows:
        by_year.setdefault(y, []).append(a)
    out = jobs.approx_order_amount_quantiles(spark, folder).collect()
    assert {r["order_year"] for r in out} == set(by_year)
    for r in out:
        values = sorted(by_year[r["order_year"]])
        n = len(values)
        assert r["orders"] == n
        qs = [r["q25"], r["q50"], r["q75"], r["q99"]]
        assert qs == sorted(qs)
        for p, q in zip((0.25, 0.5, 0.75, 0.99), qs):
            target = math.ceil(p * n)
            positions = [i + 1 for i, v in enumerate(values) if v == q]
            assert positions, "quantile must be an actual amount"
            assert min(abs(pos - target) for pos in positions) <= max(0.01 * n, 1)


def test_heavy_hitters(spark, folder):
    lines = jobs.order_items_clean(spark, folder).where(F.col("product_id").isNotNull())
    counts = Counter(r[0] for r in lines.select("product_id").collect())
    n = sum(counts.values())
    got = {r["product_id"]: r["approx_lines"] for r in jobs.heavy_hitter_products(spark, folder).collect()}
    for p, c in counts.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.009 * n:
            assert p not in got
    for p, c in got.items():
        assert abs(c - counts[p]) <= 0.001 * n


def test_stratified_sample_is_reproducible_and_in_bounds(spark, folder):
    a = sorted(r[0] for r in jobs.stratified_order_sample(spark, folder).select("order_id").collect())
    b = sorted(r[0] for r in jobs.stratified_order_sample(spark, folder).repartition(3).select("order_id").collect())
    assert a == b and len(a) == len(set(a))
    latest = jobs.orders_latest(spark, folder).where(F.col("order_date").isNotNull())
    sizes = {(r[0], r[1]): r[2] for r in latest.groupBy("order_year", "order_month").count().collect()}
    kept = Counter((r[0], r[1]) for r in jobs.stratified_order_sample(spark, folder).select("order_year", "order_month").collect())
    for k, n in sizes.items():
        assert abs(kept.get(k, 0) - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 2


def _baskets(spark, folder):
    lines = jobs.order_items_dedup(spark, folder).where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    baskets: dict[int, set[int]] = {}
    for o, p in lines.select("order_id", "product_id").collect():
        baskets.setdefault(o, set()).add(p)
    return list(baskets.values())


def _brute_itemsets(baskets, min_count):
    counts = Counter()
    frequent_items = {i for i, c in Counter(i for b in baskets for i in b).items() if c >= min_count}
    for b in baskets:
        items = sorted(b & frequent_items)
        for k in range(1, len(items) + 1):
            for combo in itertools.combinations(items, k):
                counts[combo] += 1
    return {k: v for k, v in counts.items() if v >= min_count}


def test_frequent_itemsets_match_brute_force(spark, sf001):
    baskets = _baskets(spark, sf001)
    t = len(baskets)
    expected = _brute_itemsets(baskets, math.ceil(0.001 * t))
    got = {tuple(r["items"]): r["baskets"] for r in jobs.frequent_itemsets(spark, sf001).collect()}
    assert got == expected


def test_association_rules_match_brute_force(spark, sf001):
    baskets = _baskets(spark, sf001)
    t = len(baskets)
    sets = _brute_itemsets(baskets, math.ceil(0.001 * t))
    expected = {}
    for s, c in sets.items():
        if len(s) < 2:
            continue
        for item in s:
            a = tuple(x for x in s if x != item)
            conf = c / sets[a]
            if conf >= 0.1:
                expected[(a, item)] = (c / t, conf, conf / (sets[(item,)] / t))
    got = {(tuple(r["antecedent"]), r["consequent"]): (r["support"], r["confidence"], r["lift"])
           for r in jobs.association_rules(spark, sf001).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert all(math.isclose(x, y, rel_tol=1e-9) for x, y in zip(got[k], v))


def test_rating_prediction_beats_the_mean(spark, folder):
    from tillroll.operators import learning

    pred = jobs.rating_prediction(spark, folder).toPandas()
    examples = learning.rating_examples(
        dedup.reviews_once(jobs.reviews_clean(spark, folder)),
        dedup.first_catalogue_row(jobs.products_clean(spark, folder)),
        jobs.customers_dedup(spark, folder),
    ).withColumn("_held", learning.holdout_flag("review_id")).toPandas()
    train = examples[~examples._held]
    assert set(pred.review_id) == set(examples[examples._held].review_id)
    assert pred.predicted.between(1, 5).all()
    mean = train.rating.mean()
    rmse = math.sqrt(((pred.predicted - pred.rating) ** 2).mean())
    base = math.sqrt(((mean - pred.rating) ** 2).mean())
    assert rmse <= base


def test_late_order_rows_match_a_sequential_scan(spark, folder):
    raw = with_arrival_order(read_export(spark, folder, "orders"))
    clean = cleaning.clean_orders(raw).select("_row", "order_id", "order_date").toPandas().sort_values("_row")
    newest = None
    expected = []
    for r in clean.itertuples():
        if pd.isna(r.order_date):
            continue
        if newest is not None and r.order_date < newest - pd.Timedelta(days=7):
            expected.append((r.order_id, r.order_date, newest))
        newest = r.order_date if newest is None else max(newest, r.order_date)
    got = jobs.late_order_rows(spark, folder).select("order_id", "order_date", "newest_before").collect()
    norm = lambda rows: sorted((-1 if pd.isna(a) else int(a), pd.Timestamp(b), pd.Timestamp(c)) for a, b, c in rows)
    assert norm(got) == norm(expected)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    a = metrics.customer_metrics(jobs.customers_clean(spark, sf001), jobs.orders_clean(spark, sf001).repartition(7))
    b = jobs.customer_metrics(spark, sf001)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_customer_history_versions(spark, folder):
    hist = jobs.customer_history_scd2(spark, folder)
    per = hist.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("is_current").cast("int")).alias("current"),
        F.min("version").alias("first"), F.max("version").alias("last"),
    ).collect()
    for r in per:
        assert r["current"] == 1 and r["first"] == 1 and r["last"] == r["n"]
    n_customers = read_customer_exports(spark, folder).select("customer_id").distinct().count()
    assert len(per) == n_customers


def test_recommendations_and_segments(spark, sf001):
    recs = jobs.product_recommendations(spark, sf001)
    per = recs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("product_id").alias("d")).collect()
    assert per and all(r["n"] == r["d"] <= 10 for r in per)
    seg = jobs.customer_segments(spark, sf001)
    assert seg.select("customer_id").distinct().count() == seg.count()
    assert {r[0] for r in seg.select("segment").distinct().collect()} <= set(range(5))


def test_forecast_covers_the_next_twelve_months(spark, sf001):
    f = jobs.monthly_revenue_forecast(spark, sf001).orderBy("order_year", "order_month").collect()
    assert [(r[0], r[1]) for r in f] == [(2025, m) for m in range(1, 13)]
    assert all(r[2] > 0 for r in f)


@pytest.mark.parametrize("hot", [1, 3, 10])
def test_similar_products_with_hot_buyers_counted_by_lookup(spark, sf001, hot):
    from oracle import assert_same_rows
    from tillroll.operators import baskets

    got = baskets.similar_products_by_buyers(
        jobs.order_items_dedup(spark, sf001), jobs.orders_latest(spark, sf001), hot_buyer_products=hot
    )
    assert_same_rows(got, baskets.SIMILAR_PRODUCTS_BY_BUYERS_SQL, sf001)


def test_similar_products_spread_pairs_over_tasks_and_keep_only_close_ones(spark, monkeypatch):
    from tillroll.operators import baskets

    kept = []
    monkeypatch.setattr(baskets, "PAIRS_PER_TASK", 2)
    monkeypatch.setattr(baskets, "materialize", lambda df: kept.append(df) or df)
    # Products 1 and 2 share 20 of 25 buyers; product 3 shares one or two with each.
    bought = [(1, c) for c in range(25)] + [(2, c) for c in range(20)] + [(3, c) for c in range(24, 50)] + [(3, 0)]
    rows = spark.createDataFrame([(i, *row) for i, row in enumerate(bought)], "order_id long, product_id long, customer_id long")
    got = baskets.similar_products_by_buyers(rows.select("order_id", "product_id"), rows.select("order_id", "customer_id"))
    assert [tuple(r) for r in got.collect()] == [(1, 2, 20, 0.8)]
    assert [tuple(r)[:2] for r in kept[-1].collect()] == [(1, 2)]
    # Customers 1 to 19 and 24 bought two products and customer 0 bought three: 23 pairs, two for each task.
    assert ", 12), REPARTITION_BY_NUM" in kept[-1]._jdf.queryExecution().toString()


@pytest.mark.parametrize("hot", [1, 2, 4])
def test_product_pairs_with_hot_orders_counted_by_lookup(spark, sf001, hot):
    from oracle import assert_same_rows
    from tillroll.operators import baskets

    got = baskets.product_pairs(jobs.order_items_dedup(spark, sf001), hot_order_products=hot)
    assert_same_rows(got, baskets.PRODUCT_PAIRS_SQL, sf001)


@pytest.mark.parametrize("chunk", [1, 2, 1 << 16])
def test_customer_history_matches_a_sequential_scan(spark, odd_dir, chunk):
    from tillroll.operators import learning

    arrival = cleaning.clean_customers(with_arrival_order(read_export(spark, odd_dir, "customers")))
    tracked = ("email", "city", "country_code")
    rows = arrival.select("customer_id", "_row", *tracked).toPandas().sort_values("_row")
    expected = []
    for cid, g in rows.groupby("customer_id", sort=False):
        prev, versions = None, []
        for r in g.itertuples():
            key = tuple(None if pd.isna(getattr(r, c)) else getattr(r, c) for c in tracked)
            if prev is None or key != prev:
                versions.append(r._2)
            prev = key
        for i, pos in enumerate(versions):
            nxt = versions[i + 1] if i + 1 < len(versions) else None
            expected.append((cid, i + 1, pos, nxt))
    got = learning.customer_history(arrival, tracked, chunk_rows=chunk).select(
        "customer_id", "version", "valid_from_position", "valid_to_position"
    ).collect()
    norm = lambda rs: sorted((int(a), int(b), int(c), -1 if d is None or pd.isna(d) else int(d)) for a, b, c, d in rs)
    assert norm(got) == norm(expected)


def test_similar_products_with_many_hot_buyers_uses_prefix_candidates(spark, sf001):
    from oracle import assert_same_rows
    from tillroll.operators import baskets

    # A low bar for "hot" makes most buyers hot, so candidates must come
    # from prefix filtering; a low size bar keeps enough products in play.
    for hot, min_buyers in [(1, 5), (2, 8)]:
        got = baskets.similar_products_by_buyers(
            jobs.order_items_dedup(spark, sf001), jobs.orders_latest(spark, sf001),
            min_buyers=min_buyers, hot_buyer_products=hot,
        )
        sql = baskets.SIMILAR_PRODUCTS_BY_BUYERS_SQL.replace("HAVING count(*) >= 20", f"HAVING count(*) >= {min_buyers}")
        assert_same_rows(got, sql, sf001)


def test_recommendations_with_ids_wider_than_32_bits(spark, sf001):
    from tillroll.operators import learning

    strength = learning.purchase_strength(
        jobs.order_items_dedup(spark, sf001), jobs.orders_latest(spark, sf001),
        dedup.reviews_once(jobs.reviews_clean(spark, sf001)),
    )
    shift = 1 << 40
    wide = strength.withColumns({"customer_id": F.col("customer_id") + shift, "product_id": F.col("product_id") + shift})
    recs = learning.product_recommendations(wide)
    ids = recs.agg(F.min("customer_id"), F.min("product_id")).first()
    assert ids[0] > shift and ids[1] > shift
    known = {r[0] for r in wide.select("product_id").distinct().collect()}
    assert {r[0] for r in recs.select("product_id").distinct().collect()} <= known


def test_hit_rates_on_hand_made_rows(spark):
    from tillroll.operators import learning

    recs = spark.createDataFrame([(1, 10), (1, 11), (2, 12), (3, 10)], "customer_id long, product_id long")
    later = spark.createDataFrame([(1, 11), (2, 99), (2, 10), (4, 10)], "customer_id long, product_id long")
    popular = spark.createDataFrame([(10,)], "product_id long")
    r = learning.hit_rates(recs, later, popular).first()
    # customers 1 and 2 have recommendations and later purchases; 1 bought a
    # recommended product, 2 bought the popular one.
    assert (r["customers_evaluated"], r["model_hit_rate"], r["popular_hit_rate"]) == (2, 0.5, 0.5)
